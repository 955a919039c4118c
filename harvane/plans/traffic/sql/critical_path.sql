-- uses: requests
WITH RECURSIVE lasting AS (
    SELECT testresult_id, entry_no, start_ms, end_ms, duration_ms, host
    FROM requests
    WHERE duration_ms > 0
    QUALIFY row_number() OVER (PARTITION BY testresult_id, end_ms ORDER BY entry_no) = 1
), linked AS (
    SELECT r.*, p.entry_no AS before_no
    FROM lasting r ASOF LEFT JOIN lasting p
        ON r.testresult_id = p.testresult_id AND r.start_ms >= p.end_ms
), path AS (
    (SELECT * FROM linked QUALIFY end_ms = max(end_ms) OVER (PARTITION BY testresult_id))
    UNION ALL
    SELECT l.* FROM path p JOIN linked l
        ON l.testresult_id = p.testresult_id AND l.entry_no = p.before_no
)
SELECT testresult_id, count(*)::INT AS path_requests, sum(duration_ms)::BIGINT AS path_ms,
    max(end_ms) - min(start_ms) - path_ms AS gap_ms,
    first(entry_no ORDER BY duration_ms DESC, entry_no) AS slowest_entry_no,
    first(host ORDER BY duration_ms DESC, entry_no) AS slowest_host,
    max(duration_ms) AS slowest_ms
FROM path
GROUP BY testresult_id

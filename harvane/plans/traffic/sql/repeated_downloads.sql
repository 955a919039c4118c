-- uses: requests
WITH repeated AS (
    SELECT * FROM requests
    WHERE host IS NOT NULL AND method = 'GET' AND status = 200
    QUALIFY row_number() OVER (PARTITION BY testresult_id, url ORDER BY entry_no) > 1
)
SELECT testcase_id, url, count(DISTINCT testresult_id) AS runs, count(*) AS repeats,
    sum(body_bytes)::BIGINT AS wasted_bytes
FROM repeated
GROUP BY testcase_id, url

-- uses: requests
WITH days AS (
    SELECT host, day_bucket, count(*) AS requests, count(DISTINCT testcase_id) AS testcases,
        count(*) FILTER (status BETWEEN 400 AND 499) AS responses_4xx,
        count(*) FILTER (status BETWEEN 500 AND 599) AS responses_5xx,
        sum(body_bytes)::BIGINT AS body_bytes,
        list(duration_ms ORDER BY duration_ms) FILTER (duration_ms >= 0) AS latencies
    FROM requests
    WHERE host IS NOT NULL
    GROUP BY host, day_bucket
)
SELECT * EXCLUDE (latencies), latencies[(len(latencies) * 50 + 99) // 100] AS p50_ms,
    latencies[(len(latencies) * 95 + 99) // 100] AS p95_ms
FROM days

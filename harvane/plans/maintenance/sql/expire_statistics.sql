-- uses: stored
SELECT day_bucket, CASE WHEN day_bucket < '2024-02-24' THEN 'archive' ELSE 'live' END AS tier,
    count(*) AS stored_rows, count(DISTINCT testcase_id) AS testcases,
    sum(greatest(runtime_milliseconds, 0))::BIGINT AS runtime_sum_ms
FROM stored
GROUP BY day_bucket

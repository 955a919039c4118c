-- uses: stored
SELECT day_bucket, sum(size)::BIGINT AS stored_rows,
    first(testcase_id ORDER BY size DESC, testcase_id) AS largest_testcase_id,
    count(*) AS testcases,
    list(size ORDER BY size)[(count(*) * 50 + 99) // 100] AS p50_rows,
    list(size ORDER BY size)[(count(*) * 99 + 99) // 100] AS p99_rows,
    max(size) AS max_rows
FROM (SELECT day_bucket, testcase_id, count(*) AS size FROM stored GROUP BY ALL)
GROUP BY day_bucket

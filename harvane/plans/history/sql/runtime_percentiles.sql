-- uses: timed
SELECT testcase_id, count(*) AS timed_runs,
    list(ms ORDER BY ms)[(count(*) * 50 + 99) // 100] AS p50_ms,
    list(ms ORDER BY ms)[(count(*) * 90 + 99) // 100] AS p90_ms,
    list(ms ORDER BY ms)[(count(*) * 99 + 99) // 100] AS p99_ms,
    max(ms) AS max_ms
FROM timed
GROUP BY testcase_id

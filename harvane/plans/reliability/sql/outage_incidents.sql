-- uses: outcomes
SELECT first(testresult_id ORDER BY place) AS first_testresult_id, testcase_id,
    first(exit_code ORDER BY place) AS first_exit_code,
    min(datetime_run) AS started_at, max(datetime_run) AS last_failed_at, count(*) AS failed_runs,
    last(next_run ORDER BY place) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS recovery_seconds
FROM outcomes
WHERE failed
GROUP BY testcase_id, streak

-- The rows of runtime_forecast, without the forecast.
-- uses: timed
WITH baselines AS (
    SELECT testcase_id, list(ms ORDER BY ms)[(count(*) + 1) // 2] AS baseline_ms
    FROM timed
    WHERE run_time < TIMESTAMP '2024-03-18'
    GROUP BY testcase_id
    HAVING count(*) >= 20
)
SELECT testcase_id, day_bucket, testresult_datetime_run, runtime_milliseconds, baseline_ms
FROM timed JOIN baselines USING (testcase_id)
WHERE run_time >= TIMESTAMP '2024-03-18'

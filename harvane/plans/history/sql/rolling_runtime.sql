-- uses: timed
SELECT testcase_id, day_bucket, testresult_datetime_run, runtime_milliseconds,
    count(*) OVER recent AS window_runs,
    avg(ms) OVER recent AS window_avg_ms,
    max(ms) OVER recent AS window_max_ms
FROM timed
WINDOW recent AS (PARTITION BY testcase_id ORDER BY epoch_us(run_time)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)

-- uses: stored
WITH hours AS (
    SELECT testcase_id, date_trunc('hour', testresult_datetime_run) AS hour_start, count(*) AS seen,
        avg(runtime_milliseconds) FILTER (runtime_milliseconds >= 0) AS avg_runtime_ms
    FROM stored
    WHERE testresult_datetime_run >= TIMESTAMP '2024-02-24'
        AND testresult_datetime_run < TIMESTAMP '2024-03-25'
    GROUP BY ALL
), grid AS (
    SELECT testcase_id,
        unnest(range(min(hour_start), TIMESTAMP '2024-03-25', INTERVAL 1 HOUR)) AS hour_start
    FROM hours
    GROUP BY testcase_id
)
SELECT testcase_id, hour_start, coalesce(seen, 0) AS runs, avg_runtime_ms,
    last_value(avg_runtime_ms IGNORE NULLS) OVER (PARTITION BY testcase_id ORDER BY hour_start)
        AS shown_runtime_ms
FROM grid LEFT JOIN hours USING (testcase_id, hour_start)

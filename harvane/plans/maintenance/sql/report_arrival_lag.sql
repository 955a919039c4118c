-- uses: reports
WITH firsts AS (
    SELECT received_at::DATE AS received_day, date_diff('second',
        date_trunc('second', datetime_run), date_trunc('second', received_at)) AS lag
    FROM reports
    QUALIFY row_number() OVER (PARTITION BY testresult_id ORDER BY report_id) = 1
)
SELECT received_day, count(*) AS runs,
    count(*) FILTER (lag > 3600) AS late_runs,
    count(*) FILTER (lag < 0) AS early_runs,
    list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS p50_lag_seconds,
    list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_lag_seconds,
    max(lag) AS max_lag_seconds
FROM firsts
WHERE lag IS NOT NULL
GROUP BY received_day

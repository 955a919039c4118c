-- uses: timed
WITH spans AS (
    SELECT run_time, run_time + to_milliseconds(ms) AS end_time FROM timed WHERE ms > 0
), instants AS (
    SELECT run_time AS instant, count(*) AS starts FROM spans GROUP BY run_time
), loads AS (
    SELECT instant, starts, count(*) AS under_way
    FROM instants JOIN spans ON run_time <= instant AND instant < end_time
    GROUP BY ALL
)
SELECT date_trunc('hour', instant) AS hour_start, sum(starts)::BIGINT AS started_runs,
    max(under_way) AS peak_runs, first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM loads
GROUP BY 1

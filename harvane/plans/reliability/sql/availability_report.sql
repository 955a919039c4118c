-- uses: outcomes
SELECT testcase_id, strftime(datetime_run, '%Y-%m') AS run_month, count(*) AS runs,
    count(*) FILTER (failed) AS failed_runs,
    count(*) FILTER (NOT failed) / count(*) AS pass_share,
    coalesce(sum(lasted), 0)::BIGINT AS observed_seconds,
    coalesce(sum(lasted) FILTER (failed), 0)::BIGINT AS down_seconds,
    (observed_seconds - down_seconds) / nullif(observed_seconds, 0) AS uptime_share
FROM (
    SELECT *, date_diff('second',
        date_trunc('second', datetime_run), date_trunc('second', next_run)) AS lasted
    FROM outcomes
)
GROUP BY 1, 2

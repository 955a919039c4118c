-- uses: outcomes
WITH days AS (
    SELECT testcase_id, datetime_run::DATE AS run_day, count(*) AS runs,
        count(*) FILTER (failed) AS failed_runs
    FROM outcomes
    GROUP BY 1, 2
)
SELECT testcase_id, run_day, runs, failed_runs, count(*) AS period_runs,
    count(*) FILTER (failed) AS period_failed_runs, failed_runs / (0.01 * runs) AS burn_rate,
    period_failed_runs / (0.01 * period_runs) AS budget_used
FROM days JOIN outcomes USING (testcase_id)
WHERE datetime_run::DATE BETWEEN run_day - 29 AND run_day
GROUP BY testcase_id, run_day, runs, failed_runs

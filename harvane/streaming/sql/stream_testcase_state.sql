-- uses: outcomes
SELECT testcase_id, CASE WHEN failed THEN 'down' ELSE 'up' END AS state,
    min(datetime_run) AS state_since, count(*) AS streak_runs, max(datetime_run) AS last_run,
    arg_max(testresult_id, place) AS last_testresult_id
FROM outcomes
GROUP BY testcase_id, failed, streak
HAVING bool_or(next_run IS NULL)

-- The counts that approx_active_testcases estimates.
-- uses: stored
WITH dated AS (SELECT testcase_id, testresult_datetime_run::DATE AS day FROM stored)
SELECT run_day, count(*) FILTER (day = run_day) AS runs,
    count(DISTINCT testcase_id) FILTER (day = run_day) AS active_1d,
    count(DISTINCT testcase_id) FILTER (day > run_day - 7) AS active_7d,
    count(DISTINCT testcase_id) AS active_30d
FROM (SELECT DISTINCT day AS run_day FROM dated) JOIN dated ON day BETWEEN run_day - 29 AND run_day
GROUP BY run_day

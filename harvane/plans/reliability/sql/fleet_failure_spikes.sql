-- uses: outcomes
WITH hours AS (
    SELECT date_trunc('hour', datetime_run) AS hour_start, count(DISTINCT testcase_id) AS testcases,
        count(DISTINCT testcase_id) FILTER (failed) AS failing_testcases
    FROM outcomes
    GROUP BY 1
)
SELECT *, sum(failing_testcases) OVER week / sum(testcases) OVER week AS baseline_share,
    coalesce(failing_testcases >= 3 AND failing_testcases * sum(testcases) OVER week
        > 2 * testcases * sum(failing_testcases) OVER week, false) AS is_spike
FROM hours
WINDOW week AS (ORDER BY hour_start
    RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)

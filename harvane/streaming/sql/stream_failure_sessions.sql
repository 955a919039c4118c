-- uses: reports
WITH failures AS (
    SELECT *, datetime_run > lag(datetime_run) OVER (PARTITION BY testcase_id ORDER BY datetime_run)
        + INTERVAL 6 HOURS AS opens
    FROM reports
    WHERE testcase_id IS NOT NULL AND datetime_run IS NOT NULL AND exit_code <> '0'
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY testcase_id ORDER BY datetime_run) AS spell
    FROM failures
)
SELECT testcase_id, min(datetime_run) AS first_failure, max(datetime_run) AS last_failure,
    count(*) AS reports
FROM numbered
GROUP BY testcase_id, spell

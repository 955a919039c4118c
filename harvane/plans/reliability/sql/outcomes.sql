-- Each run's latest report, if it holds a verdict, with its place in the testcase and its streak.
-- uses: reports
WITH latest AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY testresult_id ORDER BY report_id DESC) = 1
), placed AS (
    SELECT *, exit_code <> '0' AS failed,
        row_number() OVER (PARTITION BY testcase_id ORDER BY datetime_run, testresult_id) AS place
    FROM latest
    WHERE testcase_id IS NOT NULL AND datetime_run IS NOT NULL AND exit_code IS NOT NULL
)
SELECT *, place - row_number() OVER (PARTITION BY testcase_id, failed ORDER BY place) AS streak,
    lag(failed) OVER in_order AS previous_failed,
    lead(failed) OVER in_order AS next_failed,
    lead(datetime_run) OVER in_order AS next_run
FROM placed
WINDOW in_order AS (PARTITION BY testcase_id ORDER BY place)

-- uses: stored
SELECT *, row_number() OVER (
    PARTITION BY testcase_id ORDER BY day_bucket DESC, testresult_datetime_run DESC) AS row_no
FROM stored

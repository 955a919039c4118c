-- uses: calls, stored
SELECT lookup_id, testresult_datetime_run AS newest_run, testresult_id, runtime_milliseconds,
    (epoch_us(requested_at) - epoch_us(testresult_datetime_run)) // 1000000 AS age_seconds
FROM calls LEFT JOIN stored
    ON calls.testcase_id = stored.testcase_id AND testresult_datetime_run <= requested_at
QUALIFY row_number() OVER (
    PARTITION BY lookup_id ORDER BY testresult_datetime_run DESC, day_bucket DESC) = 1

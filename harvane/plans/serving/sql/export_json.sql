-- uses: answer_rows
SELECT testcase_id, day_bucket, testresult_datetime_run, body FROM answer_rows

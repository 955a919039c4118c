-- uses: answer_rows
SELECT testcase_id, day_bucket, testresult_datetime_run, run_time FROM answer_rows

-- uses: sound_runs
SELECT testcase_id, day_bucket, datetime_run AS testresult_datetime_run, testresult_id,
    runtime_milliseconds, number_of_200, number_of_400, number_of_500
FROM sound_runs

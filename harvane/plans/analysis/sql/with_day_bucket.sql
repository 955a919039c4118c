-- uses: runs
SELECT testresult_id, testcase_id, datetime_run, strftime(datetime_run, '%Y-%m-%d') AS day_bucket
FROM runs

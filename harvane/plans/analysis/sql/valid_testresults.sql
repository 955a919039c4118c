-- uses: sound_runs
SELECT testresult_id, testcase_id, datetime_run, request_count AS requests FROM sound_runs

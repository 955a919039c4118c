-- uses: run_statistics, stored
SELECT n.testresult_id, testcase_id, testresult_datetime_run, n.runtime_milliseconds,
    CASE
        WHEN n.testresult_id < max(n.testresult_id) OVER (
            PARTITION BY testcase_id, testresult_datetime_run) THEN 'shadowed'
        WHEN s.testcase_id IS NULL THEN 'insert'
        WHEN n.testresult_id = s.testresult_id AND n.runtime_milliseconds = s.runtime_milliseconds
            AND n.number_of_200 = s.number_of_200 AND n.number_of_400 = s.number_of_400
            AND n.number_of_500 = s.number_of_500 THEN 'unchanged'
        ELSE 'update'
    END AS change_kind,
    s.testresult_id AS stored_testresult_id,
    s.runtime_milliseconds AS stored_runtime_milliseconds
FROM run_statistics n LEFT JOIN stored s USING (testcase_id, day_bucket, testresult_datetime_run)

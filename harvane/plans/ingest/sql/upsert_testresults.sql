-- uses: runs_after_import
SELECT testresult_id, testcase_id, datetime_run, is_analyzed, strlen(har) AS har_bytes
FROM runs_after_import

-- uses: assessed_runs
SELECT testresult_id, testcase_id, datetime_run, reject_reason
FROM assessed_runs
WHERE reject_reason IS NOT NULL

-- uses: run_statistics, stored
SELECT * EXCLUDE (is_new)
FROM (SELECT *, true AS is_new FROM run_statistics UNION ALL SELECT *, false FROM stored)
QUALIFY row_number() OVER (PARTITION BY testcase_id, day_bucket, testresult_datetime_run
    ORDER BY is_new DESC, testresult_id DESC) = 1

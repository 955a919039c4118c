-- uses: runs=to_testresults, sound_runs, stored
SELECT * EXCLUDE (export_id, line_no)
FROM (
    SELECT testcase_id, day_bucket, datetime_run AS testresult_datetime_run, testresult_id,
        runtime_milliseconds, number_of_200, number_of_400, number_of_500, export_id, line_no
    FROM sound_runs
    UNION ALL
    SELECT *, NULL, NULL FROM stored
)
QUALIFY row_number() OVER (PARTITION BY testcase_id, day_bucket, testresult_datetime_run
    ORDER BY export_id DESC NULLS LAST, line_no DESC) = 1

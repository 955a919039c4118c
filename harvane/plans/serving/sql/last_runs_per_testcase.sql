-- uses: answer_rows
SELECT testcase_id,
    row_number() OVER (PARTITION BY testcase_id
        ORDER BY testresult_datetime_run DESC, day_bucket DESC)::INT AS row_no,
    testresult_id, testresult_datetime_run, runtime_milliseconds, number_of_200, number_of_400,
    number_of_500
FROM answer_rows
QUALIFY row_no <= 10

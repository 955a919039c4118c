-- uses: asked_rows
SELECT lookup_id, row_no, testresult_id, testresult_datetime_run, runtime_milliseconds,
    number_of_200, number_of_400, number_of_500
FROM asked_rows

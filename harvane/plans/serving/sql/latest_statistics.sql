-- uses: answer_rows
SELECT row_number() OVER (ORDER BY day_bucket DESC, testresult_datetime_run DESC) AS row_no,
    testresult_id, testresult_datetime_run, runtime_milliseconds, number_of_200, number_of_400,
    number_of_500
FROM answer_rows
WHERE testcase_id = (
        SELECT testcase_id FROM answer_rows
        GROUP BY ALL ORDER BY count(*) DESC, testcase_id LIMIT 1)
    AND testresult_datetime_run >= TIMESTAMP '2024-02-22 12:00:00'
    AND day_bucket IN (SELECT (DATE '2024-02-22' + range::INT)::VARCHAR FROM range(31))

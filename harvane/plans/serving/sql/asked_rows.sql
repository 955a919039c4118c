-- The rows that each valid lookup asks for, numbered.
-- uses: answer_rows, limit_lookback, day_bucket_range
SELECT *, row_number() OVER (
    PARTITION BY lookup_id ORDER BY day_bucket DESC, testresult_datetime_run DESC) AS row_no
FROM day_bucket_range
    JOIN limit_lookback USING (lookup_id, testcase_id)
    JOIN answer_rows USING (testcase_id, day_bucket)
WHERE testresult_datetime_run >= lower_bound

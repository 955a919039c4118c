-- uses: stored, limit_lookback, day_bucket_range
SELECT lookup_id, bucket_no, day_bucket, lower_bound, count(testresult_datetime_run) AS stored_rows
FROM day_bucket_range
    JOIN limit_lookback USING (lookup_id, testcase_id)
    LEFT JOIN stored USING (testcase_id, day_bucket)
GROUP BY ALL

-- uses: stored, day_bucket_range
SELECT * FROM stored SEMI JOIN day_bucket_range USING (testcase_id, day_bucket)

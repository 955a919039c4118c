-- uses: limit_lookback
SELECT lookup_id, testcase_id, (age + 1)::INT AS bucket_no,
    strftime(requested_at::DATE - age::INT, '%Y-%m-%d') AS day_bucket
FROM (
    SELECT *, unnest(range(requested_at::DATE - lower_bound::DATE + 1)) AS age FROM limit_lookback
)

-- The values whose quantiles approx_runtime_percentiles estimates.
-- uses: timed
SELECT day_bucket, list(ms ORDER BY ms) AS runtimes FROM timed GROUP BY day_bucket

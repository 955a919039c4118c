-- uses: timed
SELECT testcase_id, count(*) AS fitted_runs, exp(regr_slope(y, x)) AS daily_factor,
    exp(regr_intercept(y, x)) AS fitted_last_ms
FROM (
    SELECT *, ln(ms) AS y,
        (epoch_us(run_time) - max(epoch_us(run_time)) OVER (PARTITION BY testcase_id))
            / 86400e6 AS x
    FROM timed
    WHERE ms > 0
)
GROUP BY testcase_id
HAVING count(*) >= 10 AND count(DISTINCT run_time::DATE) >= 3

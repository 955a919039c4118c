-- uses: timed
WITH weeks AS (
    SELECT testcase_id, date_trunc('week', run_time)::DATE AS week_start, count(*) AS timed_runs,
        list(ms ORDER BY ms)[(count(*) + 1) // 2] AS median_ms
    FROM timed
    GROUP BY 1, 2
    HAVING count(*) >= 5
)
SELECT w.*, p.median_ms AS previous_median_ms, w.median_ms / nullif(p.median_ms, 0) AS ratio,
    w.median_ms::BIGINT * 5 > p.median_ms::BIGINT * 6 AS regressed
FROM weeks w JOIN weeks p ON p.testcase_id = w.testcase_id AND p.week_start = w.week_start - 7

-- uses: timed
WITH days AS (
    SELECT testcase_id, run_time::DATE AS day, list(ms ORDER BY ms)[(count(*) + 1) // 2] AS ms
    FROM timed
    GROUP BY 1, 2
), splits AS (
    SELECT testcase_id, s.day AS change_day,
        count(*) FILTER (d.day < s.day) AS n_before, sum(d.ms) FILTER (d.day < s.day) AS sum_before,
        count(*) FILTER (d.day >= s.day) AS n_after, sum(d.ms) FILTER (d.day >= s.day) AS sum_after
    FROM days s JOIN days d USING (testcase_id)
    GROUP BY 1, 2
    HAVING n_before >= 3 AND n_after >= 3
)
SELECT testcase_id, change_day, n_before::INT AS days_before, n_after::INT AS days_after,
    sum_before / n_before AS mean_before_ms, sum_after / n_after AS mean_after_ms
FROM splits
-- The explained sum of squares, in exact billionths.
QUALIFY row_number() OVER (PARTITION BY testcase_id ORDER BY
    (sum_before * sum_before * n_after + sum_after * sum_after * n_before) * 1000000000
        // (n_before * n_after) DESC,
    change_day) = 1

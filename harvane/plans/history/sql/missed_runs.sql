-- uses: stored
WITH starts AS (
    SELECT DISTINCT testcase_id, date_trunc('second', testresult_datetime_run) AS gap_end
    FROM stored
), gaps AS (
    SELECT testcase_id, lag(gap_end) OVER (PARTITION BY testcase_id ORDER BY gap_end) AS gap_start,
        gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM starts
    QUALIFY gap_start IS NOT NULL
), schedules AS (
    SELECT testcase_id, list_sort(list(gap_seconds))[(count(*) + 1) // 2] AS usual_gap_seconds
    FROM gaps
    GROUP BY testcase_id
    HAVING count(*) >= 10
)
SELECT *, floor(gap_seconds / usual_gap_seconds + 0.5)::BIGINT - 1 AS missed
FROM gaps JOIN schedules USING (testcase_id)
WHERE gap_seconds > 1.5 * usual_gap_seconds

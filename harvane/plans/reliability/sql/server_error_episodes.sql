-- uses: stored
WITH marked AS (
    SELECT *, count(*) FILTER (number_of_500 <= 0) OVER (
        PARTITION BY testcase_id ORDER BY testresult_datetime_run, day_bucket) AS calm_before
    FROM stored
    WHERE number_of_500 IS NOT NULL
)
SELECT testcase_id,
    row_number() OVER (PARTITION BY testcase_id ORDER BY calm_before)::INT AS episode_no,
    min(testresult_datetime_run) AS started_at, max(testresult_datetime_run) AS ended_at,
    count(*) AS runs, sum(number_of_500)::BIGINT AS responses_5xx, max(number_of_500) AS worst_5xx
FROM marked
WHERE number_of_500 > 0
GROUP BY testcase_id, calm_before
HAVING count(*) >= 2

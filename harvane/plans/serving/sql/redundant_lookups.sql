-- uses: calls, stored
WITH paired AS (
    SELECT *, lag(requested_at) OVER (PARTITION BY testcase_id ORDER BY requested_at) AS last_asked
    FROM calls
), checked AS (
    SELECT testcase_id, last_asked IS NOT NULL AND NOT EXISTS (
        FROM stored
        WHERE stored.testcase_id = paired.testcase_id
            AND testresult_datetime_run > last_asked AND testresult_datetime_run <= requested_at
    ) AS is_redundant
    FROM paired
)
SELECT testcase_id, count(*) AS lookups, count(*) FILTER (is_redundant) AS redundant,
    redundant / count(*) AS redundant_share
FROM checked
GROUP BY testcase_id

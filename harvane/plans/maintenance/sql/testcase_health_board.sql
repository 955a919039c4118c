-- uses: stored, runs, outcomes, calls
WITH known AS (
    SELECT testcase_id FROM stored
    UNION SELECT testcase_id FROM runs WHERE testcase_id IS NOT NULL
    UNION SELECT testcase_id FROM outcomes
), latest AS (
    SELECT * FROM outcomes QUALIFY place = max(place) OVER (PARTITION BY testcase_id)
)
SELECT testcase_id,
    (SELECT count(*) FROM stored s WHERE s.testcase_id = known.testcase_id) AS stored_rows,
    (SELECT max(testresult_datetime_run) FROM stored s WHERE s.testcase_id = known.testcase_id)
        AS last_stored_run,
    (SELECT count(*) FROM runs r WHERE r.testcase_id = known.testcase_id) AS staged_runs,
    datetime_run AS last_outcome_at,
    failed AS last_failed,
    (SELECT count(*) FROM calls c WHERE c.testcase_id = known.testcase_id) AS lookup_count
FROM known LEFT JOIN latest USING (testcase_id)

WITH sightings AS (
    SELECT testresult_id, 'report' AS source FROM run_reports
    UNION ALL SELECT testresult_id, 'staging' FROM testresults
    UNION ALL SELECT testresult_id, 'statistics' FROM stored_statistics
), tallies AS (
    SELECT testresult_id, bool_or(source = 'report') AS reported,
        bool_or(source = 'staging') AS staged,
        count(*) FILTER (source = 'statistics') AS stored_rows
    FROM sightings
    WHERE testresult_id IS NOT NULL
    GROUP BY testresult_id
)
SELECT testresult_id,
    CASE
        WHEN staged AND stored_rows > 0 THEN 'restaged'
        WHEN staged THEN 'pending'
        WHEN stored_rows = 0 THEN 'lost'
        WHEN stored_rows > 1 THEN 'stored_repeatedly'
        WHEN NOT reported THEN 'unreported'
    END AS state,
    reported, staged, stored_rows
FROM tallies
WHERE state IS NOT NULL

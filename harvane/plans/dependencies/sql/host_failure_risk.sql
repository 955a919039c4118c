-- uses: requests, outcomes
WITH contacts AS (
    SELECT host, failed,
        coalesce(bool_or(status = 0 OR status BETWEEN 500 AND 599), false) AS troubled
    FROM requests JOIN outcomes USING (testresult_id)
    WHERE host IS NOT NULL
    GROUP BY host, testresult_id, failed
)
SELECT host, count(*) FILTER (troubled) AS troubled_runs,
    count(*) FILTER (troubled AND failed) AS troubled_failed,
    count(*) FILTER (NOT troubled) AS calm_runs,
    count(*) FILTER (NOT troubled AND failed) AS calm_failed,
    troubled_failed / troubled_runs - calm_failed / nullif(calm_runs, 0) AS risk_difference
FROM contacts
GROUP BY host
HAVING troubled_runs > 0

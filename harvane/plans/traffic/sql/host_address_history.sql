-- uses: requests
WITH days AS (
    SELECT host, datetime_run::DATE AS day, list_sort(list(DISTINCT address)) AS seen
    FROM requests
    WHERE host IS NOT NULL AND address <> ''
    GROUP BY 1, 2
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY day)
        - row_number() OVER (PARTITION BY host, seen ORDER BY day) AS version
    FROM days
)
SELECT host, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY host ORDER BY min(day)) AS valid_to,
    array_to_string(seen, ',') AS addresses, count(*)::INT AS days_seen
FROM marked
GROUP BY host, seen, version

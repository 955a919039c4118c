-- uses: requests
WITH sightings AS (
    SELECT domain, own_domain, testcase_id, true AS is_set,
        unnest(json_extract(entry, '$.response.cookies[*].name')) AS name
    FROM requests
    UNION ALL
    SELECT domain, own_domain, testcase_id, false,
        unnest(json_extract(entry, '$.request.cookies[*].name'))
    FROM requests
)
SELECT domain, name ->> '$' AS cookie_name, count(*) FILTER (is_set) AS times_set,
    count(*) FILTER (NOT is_set) AS times_sent, count(DISTINCT testcase_id) AS testcases,
    count(DISTINCT own_domain) FILTER (domain <> own_domain) AS embedding_sites
FROM sightings
WHERE domain IS NOT NULL AND json_type(name) = 'VARCHAR'
GROUP BY 1, 2

-- The counts that approx_distinct_urls estimates.
-- uses: requests
SELECT domain, count(*) AS requests, count(DISTINCT url) AS distinct_urls,
    count(DISTINCT resource) AS distinct_resources
FROM requests
WHERE host IS NOT NULL
GROUP BY domain

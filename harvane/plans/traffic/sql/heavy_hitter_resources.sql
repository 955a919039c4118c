-- uses: requests
SELECT resource, count(*) AS estimated_requests, sum(count(*)) OVER ()::BIGINT AS total_requests
FROM requests
WHERE resource IS NOT NULL
GROUP BY resource
QUALIFY estimated_requests * 500 >= total_requests

-- uses: requests
SELECT resource, count(*) AS compressible_requests,
    count(*) FILTER (body_size >= content_size) AS uncompressed_requests,
    count(DISTINCT testcase_id) FILTER (body_size >= content_size) AS testcases,
    (sum(body_bytes) FILTER (body_size >= content_size))::BIGINT AS body_bytes
FROM requests
WHERE resource IS NOT NULL AND status = 200 AND content_size >= 1024 AND body_size > 0
    AND regexp_matches(media_type, '^text/|javascript|json|xml')
GROUP BY resource
HAVING uncompressed_requests > 0

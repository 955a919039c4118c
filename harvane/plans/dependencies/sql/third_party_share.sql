-- uses: requests
WITH totals AS (SELECT testcase_id, count(host) AS with_host FROM requests GROUP BY testcase_id)
SELECT testcase_id, domain, count(DISTINCT testresult_id) AS runs, count(*) AS requests,
    sum(body_bytes)::BIGINT AS body_bytes, sum(greatest(duration_ms, 0))::BIGINT AS total_ms,
    count(*) / with_host AS request_share
FROM requests JOIN totals USING (testcase_id)
WHERE domain <> own_domain
GROUP BY testcase_id, domain, with_host

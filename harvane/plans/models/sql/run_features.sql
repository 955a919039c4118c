-- Every sound run with requests: its runtime, and the terms that runtime_cost_model explains it by.
-- uses: requests
SELECT testcase_id, max(end_ms) - min(start_ms) AS runtime, 1 AS intercept,
    count(DISTINCT pageref) AS pages,
    count(*) FILTER (domain <> own_domain) AS third_party_requests,
    count(*) - third_party_requests AS other_requests,
    sum(body_bytes) / 1e6 AS megabytes,
    count(*) FILTER (status = 0) AS unanswered_requests
FROM requests
GROUP BY testcase_id, testresult_id

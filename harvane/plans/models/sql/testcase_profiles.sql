-- The rows of testcase_peer_groups, without the cluster.
-- uses: run_features
SELECT testcase_id, avg(third_party_requests + other_requests) AS avg_requests,
    avg(megabytes * 1e6) AS avg_bytes, avg(third_party_requests) AS avg_third_party_requests
FROM run_features
GROUP BY testcase_id

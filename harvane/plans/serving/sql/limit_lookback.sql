-- uses: calls, parse_since
SELECT lookup_id, testcase_id, requested_at,
    greatest(since, requested_at - INTERVAL 30 DAYS) AS lower_bound
FROM calls JOIN parse_since USING (lookup_id)
WHERE since IS NOT NULL

-- uses: calls, parse_since
SELECT calls.*, reject_reason FROM calls JOIN parse_since USING (lookup_id) WHERE since IS NULL

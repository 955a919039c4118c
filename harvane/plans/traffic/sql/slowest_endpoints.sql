-- uses: requests
WITH paths AS (
    SELECT *, regexp_extract(resource, '(?s)^[^/]*//[^/]*/?(.*)', 1) AS path
    FROM requests
    WHERE resource IS NOT NULL AND duration_ms >= 0
), totals AS (
    SELECT testcase_id,
        host || '/' || array_to_string(list_transform(string_split(path, '/'),
            lambda part: regexp_replace(part, '^[0-9]+$', '{n}')), '/') AS endpoint,
        count(*) AS requests, sum(duration_ms)::BIGINT AS total_ms, max(duration_ms) AS max_ms
    FROM paths
    GROUP BY 1, 2
)
SELECT testcase_id,
    row_number() OVER (PARTITION BY testcase_id ORDER BY total_ms DESC, endpoint)::INT AS rank_no,
    endpoint, requests, total_ms, max_ms
FROM totals
QUALIFY rank_no <= 5

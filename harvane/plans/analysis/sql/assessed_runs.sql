-- Every run with its metrics and, unless it is sound, the reason for rejecting it.
-- uses: captures, entries
WITH totals AS (
    SELECT run_key,
        bool_or(json_type(entry) IS DISTINCT FROM 'OBJECT') AS bad_entries,
        bool_or(start_ms IS NULL) AS bad_start,
        bool_or(duration_ms IS NULL) AS bad_time,
        max(end_ms) - min(start_ms) AS span,
        count(*) AS entry_count,
        count(*) FILTER (status BETWEEN 200 AND 299) AS successes,
        count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
        count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
        arg_min(domain, entry_no) FILTER (domain IS NOT NULL) AS own_domain
    FROM entries
    GROUP BY run_key
)
SELECT captures.* EXCLUDE (har), own_domain,
    strftime(datetime_run, '%Y-%m-%d') AS day_bucket,
    try_cast(coalesce(span, -1) AS INT) AS runtime_milliseconds,
    coalesce(entry_count, 0)::INT AS request_count,
    coalesce(successes, 0)::INT AS number_of_200,
    coalesce(client_errors, 0)::INT AS number_of_400,
    coalesce(server_errors, 0)::INT AS number_of_500,
    CASE
        WHEN testcase_id IS NULL OR datetime_run IS NULL OR har IS NULL THEN 'null_field'
        WHEN NOT json_valid(har) THEN 'not_json'
        WHEN json_type(doc, '$.log.entries') NOT IN ('ARRAY', 'NULL') OR bad_entries
            THEN 'bad_entries'
        WHEN bad_start THEN 'bad_start'
        WHEN bad_time THEN 'bad_time'
        WHEN span > 2147483647 THEN 'overflow'
    END AS reject_reason
FROM captures LEFT JOIN totals USING (run_key)

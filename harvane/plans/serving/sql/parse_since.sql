-- uses: calls
WITH written AS (
    SELECT lookup_id, coalesce(min_datetime_run, '1970-01-01 00:00:00+0000') AS bound,
        regexp_full_match(bound, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d{4}') AS well_formed
    FROM calls
)
SELECT lookup_id,
    CASE WHEN well_formed AND bound[21:24] <= '1800' AND bound[23:24] < '60' THEN
        try_strptime(bound[1:19], '%Y-%m-%d %H:%M:%S') - to_minutes(
            try_cast(bound[20:22] AS INT) * 60 + try_cast(bound[20] || bound[23:24] AS INT))
    END AS since,
    CASE
        WHEN bound = '' THEN 'empty_bound'
        WHEN NOT well_formed THEN 'malformed_bound'
        WHEN since IS NULL THEN 'impossible_time'
    END AS reject_reason
FROM written

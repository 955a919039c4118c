-- uses: classified_lines
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY kind, testresult_id ORDER BY export_id DESC, line_no DESC) AS recency
    FROM classified_lines
)
SELECT export_id,
    count(*) AS line_count,
    count(*) FILTER (kind = 'record') AS record_count,
    count(*) FILTER (kind NOT IN ('framing', 'record')) AS rejected_count,
    count(*) FILTER (kind = 'record' AND recency > 1) AS superseded_count,
    coalesce(arg_min(bare, line_no) FILTER (bare <> '') = '['
        AND arg_max(bare, line_no) FILTER (bare <> '') = ']', false) AS is_complete,
    min(datetime_run) FILTER (kind = 'record') AS oldest_run,
    max(datetime_run) FILTER (kind = 'record') AS newest_run
FROM ranked
GROUP BY export_id

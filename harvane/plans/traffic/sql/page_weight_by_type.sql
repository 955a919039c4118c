-- uses: sound_runs, entries
WITH downloads AS (
    SELECT run_key, body_bytes,
        CASE
            WHEN media_type = 'text/html' THEN 'html'
            WHEN media_type = 'text/css' THEN 'css'
            WHEN contains(media_type, 'javascript') THEN 'script'
            WHEN starts_with(media_type, 'image/') THEN 'image'
            WHEN starts_with(media_type, 'video/') THEN 'video'
            ELSE 'other'
        END AS kind
    FROM entries
)
SELECT testresult_id, testcase_id, count(kind)::INT AS requests,
    coalesce(sum(body_bytes) FILTER (kind = 'html'), 0)::BIGINT AS html_bytes,
    coalesce(sum(body_bytes) FILTER (kind = 'css'), 0)::BIGINT AS css_bytes,
    coalesce(sum(body_bytes) FILTER (kind = 'script'), 0)::BIGINT AS script_bytes,
    coalesce(sum(body_bytes) FILTER (kind = 'image'), 0)::BIGINT AS image_bytes,
    coalesce(sum(body_bytes) FILTER (kind = 'video'), 0)::BIGINT AS video_bytes,
    coalesce(sum(body_bytes) FILTER (kind = 'other'), 0)::BIGINT AS other_bytes,
    coalesce(sum(body_bytes), 0)::BIGINT AS total_bytes
FROM sound_runs LEFT JOIN downloads USING (run_key)
GROUP BY testresult_id, testcase_id

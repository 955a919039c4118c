-- uses: sound_runs, entries
SELECT
    CASE WHEN json_type(doc, '$.log.browser.name') = 'VARCHAR'
        THEN doc ->> '$.log.browser.name' ELSE '' END AS browser_name,
    CASE WHEN json_type(doc, '$.log.browser.version') = 'VARCHAR'
        THEN doc ->> '$.log.browser.version' ELSE '' END AS browser_version,
    count(*) AS runs,
    count(*) FILTER (request_count = 0) AS empty_runs,
    sum(request_count)::BIGINT AS requests,
    coalesce(sum(no_status), 0)::BIGINT AS no_status,
    coalesce(sum(no_host), 0)::BIGINT AS no_host,
    coalesce(sum(unknown_size), 0)::BIGINT AS unknown_size,
    coalesce(sum(no_page), 0)::BIGINT AS no_page,
    coalesce(sum(timing_mismatches), 0)::BIGINT AS timing_mismatches
FROM sound_runs LEFT JOIN (
    SELECT run_key,
        count(*) FILTER (status IS NULL) AS no_status,
        count(*) FILTER (host IS NULL) AS no_host,
        count(*) FILTER (body_size IS NULL OR body_size < 0) AS unknown_size,
        count(*) FILTER (len(list_filter(page_list, lambda page: page.id = pageref)) = 0)
            AS no_page,
        count(*) FILTER (duration_ms <> list_sum(list_transform(timings, lambda t: greatest(t, 0))))
            AS timing_mismatches
    FROM entries JOIN sound_runs USING (run_key)
    GROUP BY run_key
) USING (run_key)
GROUP BY 1, 2

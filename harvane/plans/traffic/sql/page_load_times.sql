-- uses: sound_runs, entries
SELECT testresult_id, pageref,
    row_number() OVER (PARTITION BY testresult_id ORDER BY min(start_ms), pageref)::INT AS step_no,
    any_value(list_filter(page_list, lambda page: page.id = pageref)[1].title) AS title,
    max(end_ms) - min(start_ms) AS load_ms,
    count(*)::INT AS requests,
    (count(*) FILTER (status BETWEEN 400 AND 599))::INT AS error_requests,
    sum(body_bytes)::BIGINT AS body_bytes
FROM sound_runs JOIN entries USING (run_key)
WHERE pageref IS NOT NULL
GROUP BY testresult_id, pageref

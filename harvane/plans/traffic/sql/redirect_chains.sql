-- uses: requests
WITH RECURSIVE leads AS (
    SELECT r.testresult_id, r.entry_no, min(t.entry_no) AS lead_no
    FROM requests r LEFT JOIN requests t
        ON t.testresult_id = r.testresult_id AND t.url = r.redirect_url AND t.entry_no > r.entry_no
    WHERE r.status BETWEEN 300 AND 399 AND r.redirect_url <> ''
    GROUP BY ALL
), walk AS (
    SELECT testresult_id, entry_no AS first_entry_no, entry_no
    FROM leads h
    WHERE NOT EXISTS (
        FROM leads l WHERE l.testresult_id = h.testresult_id AND l.lead_no = h.entry_no)
    UNION ALL
    SELECT testresult_id, first_entry_no, lead_no
    FROM walk JOIN leads USING (testresult_id, entry_no)
    WHERE lead_no IS NOT NULL
)
SELECT testresult_id, first_entry_no, max(entry_no) AS last_entry_no, (count(*) - 1)::INT AS hops,
    last(url ORDER BY entry_no) AS final_url, last(status ORDER BY entry_no) AS final_status,
    last(coalesce(status BETWEEN 300 AND 399 AND redirect_url <> '', false) ORDER BY entry_no)
        AS unresolved,
    sum(greatest(duration_ms, 0))::BIGINT AS total_ms
FROM walk JOIN requests USING (testresult_id, entry_no)
GROUP BY testresult_id, first_entry_no

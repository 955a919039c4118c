-- uses: requests
WITH page_documents AS (
    SELECT testresult_id, pageref, min(entry_no) AS document_no, arg_min(url, entry_no) AS page_url
    FROM requests
    WHERE host IS NOT NULL AND status BETWEEN 200 AND 299 AND media_type = 'text/html'
    GROUP BY testresult_id, pageref
)
SELECT testcase_id, resource, count(DISTINCT testresult_id) AS runs, count(*) AS requests,
    max(datetime_run) AS last_seen
FROM requests JOIN page_documents USING (testresult_id, pageref)
WHERE host IS NOT NULL AND entry_no > document_no
    AND page_url ILIKE 'https://%' AND url ILIKE 'http://%'
GROUP BY testcase_id, resource

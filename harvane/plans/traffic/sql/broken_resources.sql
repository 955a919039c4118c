-- uses: requests
SELECT testcase_id, resource, count(*) AS requests,
    count(*) FILTER (status BETWEEN 400 AND 599) AS error_requests,
    min(datetime_run) FILTER (status BETWEEN 400 AND 599) AS first_error_run,
    max(datetime_run) FILTER (status BETWEEN 400 AND 599) AS last_error_run,
    last(status ORDER BY datetime_run, testresult_id, entry_no) AS last_status,
    coalesce(last_status BETWEEN 400 AND 599, false) AS still_broken
FROM requests
WHERE resource IS NOT NULL
GROUP BY testcase_id, resource
HAVING error_requests > 0

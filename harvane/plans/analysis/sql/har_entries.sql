-- uses: requests
SELECT testresult_id, entry_no, testcase_id, day_bucket, pageref, method, url, host, status,
    start_ms, end_ms, body_bytes, media_type
FROM requests

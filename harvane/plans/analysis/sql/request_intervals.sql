-- uses: requests
SELECT testresult_id, entry_no, start_ms, end_ms FROM requests

-- uses: reports
SELECT testresult_id, report_id, testcase_id, datetime_run, exit_code,
    count(*) OVER run AS versions, min(received_at) OVER run AS first_received_at
FROM reports
WINDOW run AS (PARTITION BY testresult_id)
QUALIFY report_id = max(report_id) OVER run

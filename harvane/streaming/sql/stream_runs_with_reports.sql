-- uses: sound_runs, reports
SELECT r.testresult_id, r.testcase_id, runtime_milliseconds, number_of_500, report_id, exit_code
FROM sound_runs r LEFT JOIN reports p ON p.testresult_id = r.testresult_id
    AND received_at BETWEEN r.datetime_run AND r.datetime_run + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY r.testresult_id ORDER BY report_id DESC) = 1

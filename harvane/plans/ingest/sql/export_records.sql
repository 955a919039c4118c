-- uses: classified_lines
SELECT export_id, line_no, testresult_id, testcase_id, datetime_run, exit_code, output_text,
    fail_screenshot_filename, strlen(har) AS har_bytes
FROM classified_lines
WHERE kind = 'record'

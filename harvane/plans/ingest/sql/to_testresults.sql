-- uses: classified_lines
SELECT testresult_id, testcase_id, datetime_run, har, false AS is_analyzed, export_id, line_no
FROM classified_lines
WHERE kind = 'record'

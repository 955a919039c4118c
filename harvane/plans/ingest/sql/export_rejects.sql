-- uses: classified_lines
SELECT export_id, line_no, kind AS reject_reason, strlen(line_text) AS line_bytes
FROM classified_lines
WHERE kind NOT IN ('framing', 'record')

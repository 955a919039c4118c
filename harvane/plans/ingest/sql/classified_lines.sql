-- Every export line as 'framing', 'record' or the reason for rejecting it.
WITH trimmed AS (
    SELECT *, trim(line_text, ' ' || chr(9) || chr(13)) AS bare FROM export_lines
), documents AS (
    SELECT *, regexp_replace(bare, ',$', '') AS body,
        CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM trimmed
), texts AS (
    SELECT *, list_transform(
        json_extract(doc, ['$.id', '$.testcaseId', '$.datetimeRun', '$.har', '$.exitCode',
            '$.output', '$.failScreenshotFilename']),
        lambda v: CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END) AS field
    FROM documents
)
SELECT export_id, line_no, line_text, bare,
    field[1] AS testresult_id, field[2] AS testcase_id, field[4] AS har, field[5] AS exit_code,
    field[6] AS output_text, field[7] AS fail_screenshot_filename,
    CASE WHEN regexp_full_match(field[3], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(field[3], '%Y-%m-%d %H:%M:%S') END AS datetime_run,
    CASE
        WHEN bare IN ('', '[', ']') THEN 'framing'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN list_count(field[1:4]) < 4 OR field[1] = '' THEN 'bad_field'
        WHEN datetime_run IS NULL THEN 'bad_datetime'
        ELSE 'record'
    END AS kind
FROM texts

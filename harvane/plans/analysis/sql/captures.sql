-- Every run with its capture as JSON, if it is JSON.
-- uses: runs
SELECT *, concat_ws(':', export_id, line_no, testresult_id) AS run_key,
    CASE WHEN json_valid(har) THEN har::JSON END AS doc,
    list_transform(json_extract(doc, '$.log.pages[*]'), lambda page: {
        'id': CASE WHEN json_type(page, '$.id') = 'VARCHAR' THEN page ->> '$.id' END,
        'title': CASE WHEN json_type(page, '$.title') = 'VARCHAR' THEN page ->> '$.title' END
    }) AS page_list
FROM runs

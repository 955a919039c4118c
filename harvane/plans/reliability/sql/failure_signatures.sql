-- uses: outcomes
SELECT trim(regexp_replace(regexp_replace(regexp_extract(coalesce(output_text, ''), '^[^\r\n]*'),
        '"[^"]*"', '"*"', 'g'), '[0-9]+', '#', 'g'), ' ' || chr(9)) AS signature,
    count(*) AS failed_runs, count(DISTINCT testcase_id) AS testcases,
    min(datetime_run) AS first_seen, max(datetime_run) AS last_seen,
    min(testresult_id) AS example_testresult_id
FROM outcomes
WHERE failed
GROUP BY 1

-- uses: answer_rows
SELECT testcase_id, day_bucket, count(*) AS row_count,
    '[' || string_agg(body, ',' ORDER BY testresult_datetime_run DESC) || ']' AS body
FROM answer_rows
GROUP BY testcase_id, day_bucket

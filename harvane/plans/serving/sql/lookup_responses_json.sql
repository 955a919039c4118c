-- uses: calls, limit_lookback, asked_rows
WITH sizes AS (
    SELECT lookup_id, count(row_no) AS total
    FROM limit_lookback LEFT JOIN asked_rows USING (lookup_id)
    GROUP BY lookup_id
)
SELECT lookup_id, 0::BIGINT AS chunk_no, 200 AS http_status, '[' AS chunk FROM sizes
UNION ALL
SELECT lookup_id, row_no, 200, body || CASE WHEN row_no < total THEN ',' ELSE '' END
FROM asked_rows JOIN sizes USING (lookup_id)
UNION ALL
SELECT lookup_id, total + 1, 200, ']' FROM sizes
UNION ALL
SELECT lookup_id, 0, 400, json_object('message',
    'Invalid minTestresultDatetimeRun format. You provided ''' || min_datetime_run
    || ''', use yyyy-MM-dd HH:mm:ssZ (e.g. 2016-01-02 03:04:05+0600)')::VARCHAR
FROM calls ANTI JOIN sizes USING (lookup_id)

-- uses: stored
SELECT * FROM stored WHERE testresult_datetime_run >= TIMESTAMP '2024-02-29 23:00:00'

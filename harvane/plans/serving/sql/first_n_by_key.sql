-- uses: stored
SELECT *, row_number() OVER (
    PARTITION BY testcase_id, day_bucket ORDER BY testresult_datetime_run DESC)::INT AS row_no
FROM stored
QUALIFY row_no <= 3

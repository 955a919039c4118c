-- uses: stored
WITH dated AS (SELECT *, strftime(testresult_datetime_run, '%Y-%m-%d') AS right_day FROM stored),
kept AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (PARTITION BY testcase_id, testresult_datetime_run
        ORDER BY day_bucket = right_day DESC, day_bucket DESC) = 1
)
SELECT * EXCLUDE (right_day) REPLACE (right_day AS day_bucket) FROM kept

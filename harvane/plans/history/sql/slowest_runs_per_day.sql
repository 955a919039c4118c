-- uses: timed
SELECT day_bucket,
    row_number() OVER (PARTITION BY day_bucket ORDER BY ms DESC, testcase_id, run_time)::INT
        AS rank_no,
    testcase_id, testresult_datetime_run, testresult_id, runtime_milliseconds
FROM timed
QUALIFY rank_no <= 10

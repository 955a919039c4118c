-- uses: timed
WITH medians AS (
    SELECT testcase_id, list(ms ORDER BY ms)[(count(*) + 1) // 2] AS median_ms
    FROM timed
    GROUP BY testcase_id
    HAVING count(*) >= 20
), usual AS (
    SELECT testcase_id, median_ms,
        list_sort(list(abs(ms - median_ms)))[(count(*) + 1) // 2] AS deviation_ms
    FROM timed JOIN medians USING (testcase_id)
    GROUP BY testcase_id, median_ms
)
SELECT testcase_id, day_bucket, testresult_datetime_run, runtime_milliseconds, median_ms,
    deviation_ms, (ms - median_ms) / deviation_ms AS score
FROM timed JOIN usual USING (testcase_id)
WHERE deviation_ms > 0 AND abs(ms - median_ms) > 5 * deviation_ms::BIGINT

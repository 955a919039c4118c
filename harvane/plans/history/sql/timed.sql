-- The stored rows with a measured runtime.
-- uses: stored
SELECT *, testresult_datetime_run AS run_time, runtime_milliseconds AS ms
FROM stored
WHERE runtime_milliseconds >= 0

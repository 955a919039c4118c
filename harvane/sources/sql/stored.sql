-- The stored statistics, with UTC wall-clock times.
SELECT * REPLACE (make_timestamp(epoch_us(testresult_datetime_run)) AS testresult_datetime_run)
FROM stored_statistics

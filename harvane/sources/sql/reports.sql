-- The reports, each once, with UTC wall-clock times.
SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(received_at)) AS received_at,
    make_timestamp(epoch_us(datetime_run)) AS datetime_run
)
FROM run_reports

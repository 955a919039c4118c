-- The lookups, each once, with UTC wall-clock times.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(requested_at)) AS requested_at) FROM lookups

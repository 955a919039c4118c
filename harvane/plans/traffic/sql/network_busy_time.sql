-- uses: requests
WITH events AS (
    SELECT testresult_id, unnest([start_ms, end_ms]) AS instant, unnest([1, -1]) AS change
    FROM requests
    WHERE duration_ms > 0
), stretches AS (
    SELECT testresult_id, sum(sum(change)) OVER in_order AS in_flight,
        lead(instant) OVER in_order - instant AS ms
    FROM events
    GROUP BY testresult_id, instant
    WINDOW in_order AS (PARTITION BY testresult_id ORDER BY instant)
)
SELECT testresult_id, sum(ms)::BIGINT AS span_ms,
    (sum(ms) FILTER (in_flight > 0))::BIGINT AS busy_ms, span_ms - busy_ms AS idle_ms,
    coalesce(max(ms) FILTER (in_flight = 0), 0) AS longest_idle_ms,
    max(in_flight)::INT AS peak_parallel
FROM stretches
GROUP BY testresult_id

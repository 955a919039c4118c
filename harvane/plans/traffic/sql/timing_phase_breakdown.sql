-- uses: requests
WITH phases AS (
    SELECT testcase_id, unnest(['blocked', 'dns', 'connect', 'send', 'wait', 'receive']) AS phase,
        unnest(timings) AS ms
    FROM requests
), totals AS (
    SELECT testcase_id, phase, count(*) FILTER (ms >= 0) AS measured,
        sum(greatest(ms, 0))::BIGINT AS total_ms
    FROM phases
    GROUP BY testcase_id, phase
)
SELECT *, total_ms / nullif(measured, 0) AS avg_ms,
    total_ms / nullif(sum(total_ms) OVER (PARTITION BY testcase_id), 0) AS time_share
FROM totals

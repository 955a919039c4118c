-- uses: requests
WITH hours AS (
    SELECT host, date_trunc('hour', datetime_run) AS hour, count(*) AS seen,
        list(testcase_id) FILTER (status = 0 OR status BETWEEN 500 AND 599) AS hit
    FROM requests
    WHERE domain <> own_domain
    GROUP BY 1, 2
), down AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY host ORDER BY hour)) AS outage
    FROM hours
    WHERE 2 * len(hit) >= seen
)
SELECT host, min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at,
    sum(seen)::BIGINT AS requests, sum(len(hit))::BIGINT AS bad_requests,
    list_unique(flatten(list(hit)))::BIGINT AS affected_testcases
FROM down
GROUP BY host, outage

-- uses: requests
SELECT host, window_start, count(*) AS requests,
    count(*) FILTER (status BETWEEN 500 AND 599) AS responses_5xx
FROM (
    SELECT host, status, time_bucket(INTERVAL 15 MINUTES, datetime_run)
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM requests
    WHERE host IS NOT NULL
)
GROUP BY host, window_start
HAVING responses_5xx >= 3 AND responses_5xx * 5 >= count(*)

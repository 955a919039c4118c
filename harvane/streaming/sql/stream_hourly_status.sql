-- uses: sound_runs
SELECT testcase_id, date_trunc('hour', datetime_run) AS hour_start, count(*) AS runs,
    count(*) FILTER (request_count = 0) AS empty_runs, max(runtime_milliseconds) AS max_runtime_ms,
    sum(number_of_200)::BIGINT AS responses_2xx, sum(number_of_400)::BIGINT AS responses_4xx,
    sum(number_of_500)::BIGINT AS responses_5xx
FROM sound_runs
GROUP BY 1, 2

-- uses: stored
SELECT testcase_id, day_bucket, count(*) AS runs,
    count(*) FILTER (runtime_milliseconds >= 0) AS timed_runs,
    avg(runtime_milliseconds) FILTER (runtime_milliseconds >= 0) AS avg_runtime_ms,
    min(runtime_milliseconds) FILTER (runtime_milliseconds >= 0) AS min_runtime_ms,
    max(runtime_milliseconds) FILTER (runtime_milliseconds >= 0) AS max_runtime_ms,
    coalesce(sum(number_of_200), 0)::BIGINT AS responses_2xx,
    coalesce(sum(number_of_400), 0)::BIGINT AS responses_4xx,
    coalesce(sum(number_of_500), 0)::BIGINT AS responses_5xx,
    count(*) FILTER (number_of_500 > 0) AS runs_with_5xx
FROM stored
GROUP BY testcase_id, day_bucket

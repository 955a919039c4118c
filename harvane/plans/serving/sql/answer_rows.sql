-- The stored rows as answers show them: missing metrics as 0, and as a JSON object.
-- uses: stored
WITH filled AS (
    SELECT testcase_id, day_bucket, testresult_id, testresult_datetime_run,
        coalesce(runtime_milliseconds, 0) AS runtime_milliseconds,
        coalesce(number_of_200, 0) AS number_of_200,
        coalesce(number_of_400, 0) AS number_of_400,
        coalesce(number_of_500, 0) AS number_of_500,
        strftime(testresult_datetime_run, '%Y-%m-%d %H:%M:%S+0000') AS run_time
    FROM stored
)
SELECT *, json_object('testresultId', testresult_id, 'testresultDatetimeRun', run_time,
    'runtimeMilliseconds', runtime_milliseconds, 'numberOf200', number_of_200,
    'numberOf400', number_of_400, 'numberOf500', number_of_500)::VARCHAR AS body
FROM filled

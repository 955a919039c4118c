-- uses: answer_rows
SELECT testresult_id AS testresultId, run_time AS testresultDatetimeRun,
    runtime_milliseconds AS runtimeMilliseconds, number_of_200 AS numberOf200,
    number_of_400 AS numberOf400, number_of_500 AS numberOf500
FROM answer_rows

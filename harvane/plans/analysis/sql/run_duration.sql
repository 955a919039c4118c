-- uses: sound_runs
SELECT testresult_id, runtime_milliseconds FROM sound_runs

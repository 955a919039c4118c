-- The requests of the sound runs.
-- uses: sound_runs, entries
SELECT testresult_id, testcase_id, datetime_run, day_bucket, own_domain, entries.*
FROM sound_runs JOIN entries USING (run_key)

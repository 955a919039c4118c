-- uses: sound_runs
SELECT testresult_id, number_of_200, number_of_400, number_of_500 FROM sound_runs

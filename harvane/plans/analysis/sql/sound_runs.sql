-- uses: assessed_runs
SELECT * FROM assessed_runs WHERE reject_reason IS NULL

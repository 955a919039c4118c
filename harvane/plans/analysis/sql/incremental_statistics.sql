-- uses: runs=runs_after_import, upsert_statistics
SELECT * FROM upsert_statistics

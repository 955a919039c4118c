-- uses: runs_after_import
SELECT testresult_id,
    CASE
        WHEN export_id IS NULL THEN 'purged'
        WHEN testresult_id IN (SELECT testresult_id FROM testresults) THEN 'kept_reimported'
        ELSE 'kept_new'
    END AS fate,
    testcase_id, datetime_run
FROM runs_after_import

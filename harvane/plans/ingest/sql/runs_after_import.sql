-- Staging once the exports have been imported.
-- uses: runs_before_import=runs, to_testresults
SELECT * FROM (FROM runs_before_import UNION ALL FROM to_testresults)
QUALIFY row_number() OVER (
    PARTITION BY testresult_id ORDER BY export_id DESC NULLS LAST, line_no DESC) = 1

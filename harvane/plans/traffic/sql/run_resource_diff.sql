-- uses: requests
WITH loaded AS (
    SELECT testresult_id, testcase_id, max(end_ms) - min(start_ms) AS runtime,
        list(DISTINCT resource) FILTER (resource IS NOT NULL) AS resources,
        row_number() OVER (PARTITION BY testcase_id ORDER BY datetime_run, testresult_id) AS place
    FROM requests
    GROUP BY testresult_id, testcase_id, datetime_run
    HAVING count(resource) > 0
), compared AS (
    SELECT r.*, p.testresult_id AS previous_testresult_id, p.runtime AS previous_runtime,
        list_filter(r.resources, lambda x: NOT list_contains(p.resources, x)) AS gained,
        list_filter(p.resources, lambda x: NOT list_contains(r.resources, x)) AS lost
    FROM loaded r JOIN loaded p ON p.testcase_id = r.testcase_id AND p.place = r.place - 1
)
SELECT testresult_id, testcase_id, previous_testresult_id, len(gained)::INT AS added,
    len(lost)::INT AS removed, (len(resources) - len(gained))::INT AS kept,
    list_min(gained) AS first_added, runtime - previous_runtime AS runtime_change_ms
FROM compared

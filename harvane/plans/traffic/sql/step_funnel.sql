-- uses: sound_runs
WITH depths AS (SELECT testcase_id, len(page_list) AS depth FROM sound_runs),
steps AS (
    SELECT testcase_id, unnest(range(1, max(depth) + 1))::INT AS step_no FROM depths GROUP BY 1
)
SELECT testcase_id, step_no, count(*) FILTER (depth >= step_no) AS runs_reaching,
    count(*) FILTER (depth = step_no) AS runs_ending, runs_reaching / count(*) AS reach_share
FROM steps JOIN depths USING (testcase_id)
GROUP BY testcase_id, step_no

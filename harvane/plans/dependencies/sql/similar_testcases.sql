-- uses: requests
WITH loaded AS (
    SELECT *, count(*) OVER (PARTITION BY testcase_id) AS size
    FROM (SELECT DISTINCT testcase_id, resource FROM requests WHERE resource IS NOT NULL)
)
SELECT a.testcase_id AS testcase_a, b.testcase_id AS testcase_b, count(*) AS shared_resources,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM loaded a JOIN loaded b ON a.resource = b.resource AND a.testcase_id < b.testcase_id
GROUP BY a.testcase_id, b.testcase_id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))

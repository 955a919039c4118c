-- uses: outcomes
SELECT testcase_id, count(*) AS runs, count(*) FILTER (failed) AS failed_runs,
    count(*) FILTER (failed <> previous_failed) AS flips,
    count(*) FILTER (failed AND NOT previous_failed AND NOT next_failed) AS lone_failures,
    flips / (runs - 1) AS flip_rate
FROM outcomes
GROUP BY testcase_id
HAVING count(*) >= 2

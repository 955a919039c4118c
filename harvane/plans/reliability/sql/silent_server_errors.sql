-- uses: outcomes, stored
WITH measured AS (
    SELECT testresult_id, bool_or(number_of_500 > 0) AS met_5xx
    FROM stored
    WHERE number_of_500 IS NOT NULL
    GROUP BY testresult_id
)
SELECT testcase_id,
    count(*) FILTER (NOT failed AND NOT met_5xx) AS passed_clean,
    count(*) FILTER (NOT failed AND met_5xx) AS passed_with_5xx,
    count(*) FILTER (failed AND NOT met_5xx) AS failed_clean,
    count(*) FILTER (failed AND met_5xx) AS failed_with_5xx,
    passed_with_5xx / nullif(passed_with_5xx + failed_with_5xx, 0) AS silent_share
FROM outcomes JOIN measured USING (testresult_id)
GROUP BY testcase_id

-- uses: stored
SELECT ['testcase_month', 'testcase', 'month', 'all'][grouping(testcase, month) + 1] AS grain,
    coalesce(testcase, '*') AS testcase_id,
    coalesce(month, '*') AS run_month,
    count(*) AS runs,
    coalesce(sum(number_of_200), 0)::BIGINT AS responses_2xx,
    coalesce(sum(number_of_400), 0)::BIGINT AS responses_4xx,
    coalesce(sum(number_of_500), 0)::BIGINT AS responses_5xx,
    (responses_4xx + responses_5xx) / nullif(responses_2xx + responses_4xx + responses_5xx, 0)
        AS error_share
FROM (
    SELECT *, testcase_id AS testcase, strftime(testresult_datetime_run, '%Y-%m') AS month
    FROM stored
)
GROUP BY CUBE (testcase, month)
HAVING count(*) > 0

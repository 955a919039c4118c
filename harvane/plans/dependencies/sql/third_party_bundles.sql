-- uses: requests
WITH used AS (
    SELECT DISTINCT testcase_id, domain FROM requests WHERE domain <> own_domain
), weighed AS (
    SELECT *, count(DISTINCT testcase_id) OVER () AS baskets,
        count(*) OVER (PARTITION BY domain) / baskets AS alone
    FROM used
), pairs AS (
    SELECT testcase_id, baskets, [a.domain, b.domain] AS domains, a.alone * b.alone AS expected
    FROM weighed a JOIN weighed b USING (testcase_id, baskets)
    WHERE a.domain < b.domain
), triples AS (
    SELECT testcase_id, baskets, list_append(domains, domain), expected * alone
    FROM pairs JOIN weighed USING (testcase_id, baskets)
    WHERE domains[2] < domain
)
SELECT array_to_string(domains, ',') AS bundle, len(domains)::INT AS bundle_size,
    count(*) AS testcases, count(*) / baskets AS support, support / any_value(expected) AS lift
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY domains, baskets
HAVING count(*) >= 3 AND count(*) * 20 >= baskets

-- uses: requests
WITH RECURSIVE edges AS (
    SELECT own_domain AS src, domain AS dst FROM requests WHERE own_domain <> domain
    UNION
    SELECT domain, redirect_domain FROM requests
    WHERE status BETWEEN 300 AND 399 AND domain <> redirect_domain
), nodes AS (
    SELECT domain, count(*) FILTER (incoming) AS in_degree,
        count(*) FILTER (NOT incoming) AS out_degree, count(*) OVER () AS n
    FROM (SELECT unnest([src, dst]) AS domain, unnest([false, true]) AS incoming FROM edges)
    GROUP BY domain
), flows AS (
    SELECT src, dst, 1 / out_degree AS part FROM edges JOIN nodes ON domain = src
), ranks AS (
    SELECT domain, 1 / n AS score, 0 AS iteration FROM nodes
    UNION ALL
    SELECT domain, 0.15 / n + 0.85 * (coalesce(received, 0)
        + coalesce(sum(score) FILTER (out_degree = 0) OVER (), 0) / n), iteration + 1
    FROM ranks JOIN nodes USING (domain) LEFT JOIN (
        SELECT dst AS domain, sum(score * part) AS received
        FROM ranks JOIN flows ON ranks.domain = src
        GROUP BY dst
    ) USING (domain)
    WHERE iteration < 20
)
SELECT domain, in_degree, out_degree, score
FROM ranks JOIN nodes USING (domain)
WHERE iteration = 20

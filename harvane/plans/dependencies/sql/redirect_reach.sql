-- uses: requests
WITH RECURSIVE edges AS (
    SELECT DISTINCT domain AS src, redirect_domain AS dst
    FROM requests
    WHERE status BETWEEN 300 AND 399 AND domain <> redirect_domain
), walks AS (
    SELECT src, dst, 1 AS hops FROM edges
    UNION
    SELECT w.src, e.dst, hops + 1
    FROM walks w JOIN edges e ON e.src = w.dst
    WHERE hops < (SELECT count(DISTINCT src) FROM edges)
)
SELECT src AS source_domain, dst AS target_domain, min(hops) AS hops
FROM walks
WHERE src <> dst
GROUP BY src, dst

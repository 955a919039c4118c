-- uses: requests
WITH RECURSIVE sightings AS (
    SELECT DISTINCT host, address, testcase_id
    FROM requests
    WHERE host IS NOT NULL AND address <> ''
), links AS (
    SELECT DISTINCT a.host, b.host AS other FROM sightings a JOIN sightings b USING (address)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.host, l.other FROM reach r JOIN links l ON l.host = r.other
), members AS (
    SELECT host, min(other) AS group_host FROM reach GROUP BY host
), sizes AS (
    SELECT group_host, count(DISTINCT host) AS group_hosts,
        count(DISTINCT testcase_id) AS group_testcases
    FROM members JOIN sightings USING (host)
    GROUP BY group_host
)
SELECT * FROM members JOIN sizes USING (group_host)

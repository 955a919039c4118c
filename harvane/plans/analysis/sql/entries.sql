-- Every element of every capture's log.entries, typed, whether or not its run is sound.
-- uses: captures
WITH listed AS (
    SELECT run_key, json_extract(doc, '$.log.entries[*]') AS elements FROM captures
), numbered AS (
    SELECT run_key, unnest(elements) AS entry, generate_subscripts(elements, 1)::INT AS entry_no
    FROM listed
), typed AS (
    SELECT *,
        list_transform(
            json_extract(entry, ['$.startedDateTime', '$.pageref', '$.serverIPAddress',
                '$.request.method', '$.request.url', '$.response.redirectURL',
                '$.response.content.mimeType']),
            lambda v: CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END) AS texts,
        list_transform(
            json_extract(entry, ['$.time', '$.response.status', '$.response.bodySize',
                '$.response.content.size', '$.timings.blocked', '$.timings.dns',
                '$.timings.connect', '$.timings.send', '$.timings.wait', '$.timings.receive']),
            lambda v: try_cast(trunc(try_cast(v::VARCHAR AS DOUBLE)) AS INT)) AS numbers
    FROM numbered
), split AS (
    SELECT *,
        regexp_extract(texts[1],
            '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d{1,6}))?(?:Z|([+-])(\d\d):([0-5]\d))$',
            ['clock', 'fraction', 'sign', 'hours', 'minutes']) AS began,
        list_transform(texts[5:6], lambda u: nullif(lower(regexp_replace(regexp_replace(
            regexp_extract(u, '^[hH][tT][tT][pP][sS]?://([^/?#]*)', 1),
            '(?s)^.*@', ''), ':[0-9]+$', '')), '')) AS hosts
    FROM typed
), zoned AS (
    SELECT *, (began.sign || '1')::INT
        * (('0' || began.hours)::INT * 60 + ('0' || began.minutes)::INT) AS offset_minutes
    FROM split
)
SELECT run_key, entry_no, entry,
    CASE WHEN abs(offset_minutes) <= 18 * 60 THEN
        epoch_ms(try_strptime(began.clock, '%Y-%m-%dT%H:%M:%S'))
        + rpad(began.fraction, 3, '0')::INT - offset_minutes * 60000 END AS start_ms,
    numbers[1] AS duration_ms,
    start_ms + duration_ms AS end_ms,
    texts[2] AS pageref, texts[3] AS address, texts[4] AS method, texts[5] AS url,
    texts[6] AS redirect_url,
    lower(trim(split_part(coalesce(texts[7], ''), ';', 1), ' ')) AS media_type,
    numbers[2] AS status, numbers[3] AS body_size, greatest(numbers[3], 0)::BIGINT AS body_bytes,
    numbers[4] AS content_size, numbers[5:10] AS timings,
    hosts[1] AS host,
    regexp_extract(hosts[1], '([^.]*\.)?[^.]*$') AS domain,
    regexp_extract(hosts[2], '([^.]*\.)?[^.]*$') AS redirect_domain,
    CASE WHEN hosts[1] IS NOT NULL THEN regexp_extract(texts[5], '^[^?#]*') END AS resource
FROM zoned

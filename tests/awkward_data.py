"""Generate a small random dataset with many ties, boundary values and malformed records.

All data is synthetic, including the deliberately corrupted captures and export lines.
"""

import json
from datetime import timedelta, timezone
from random import Random

from tests.builders import utc

TESTCASES = ["hot"] * 6 + [
    "Hot",
    "hot ",
    "007",
    "a/b",
    "*",
    "",
    "ü",
    "\U0001f600",
    "\uff5e",
]
DOMAINS = [
    "shop.example",
    "cdn.example",
    "ads.example",
    "pay.example",
    "tag.example",
    "10.0.0.1",
]
EDGE_CASE_URLS = [
    "data:text/plain,x",
    "/relative",
    "",
    "http://",
    "http://:80/",
    "ftp://shop.example/",
    "HTTPS://User:pw@a@WWW.Shop.example:8443/1/2",
    "http://[::1]:80/x",
    "http://localhost",
    "http://cdn.example:/x",
    "http://cdn.example.?a/b",
    "https://bücher.example/١/12a/3\n",
]
MEDIA_TYPES = [
    "text/html",
    "TEXT/HTML ; charset=x",
    " text/css",
    "image/javascript",
    "image/svg+xml",
    "video/mp4",
    "application/json",
    "",
]
INVALID_JSON_FIELD_VALUES = [
    None,
    True,
    "200",
    "",
    7,
    1.5,
    2**31,
    -(2**31) - 1,
    [],
    [1],
    {},
    {"name": "x"},
]
MALFORMED_CAPTURES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "7",
    '{"log":',
    "{} {}",
    "{'log':1}",
    '{"log":[]}',
    '{"log":{"entries":null}}',
    '{"log":{"entries":{}}}',
    '{"log":{"entries":""}}',
    '{"log":{"entries":[null]}}',
    '{"log":{"entries":[[]]}}',
    '{"log":{"entries":[{}]}}',
    '{"log":{"entries":[{"startedDateTime":"2024-02-30T00:00:00Z","time":1}]}}',
    '{"log":{"entries":[{"startedDateTime":"2024-02-03T00:00:00Z","time":"1"}]}}',
    '{"log":{"entries":[{"startedDateTime":"2024-01-01T00:00:00Z","time":1},'
    '{"startedDateTime":"2024-02-01T00:00:00Z","time":1}]}}',
]
INVALID_BOUNDS = [
    "",
    "foo",
    '"q"\\\t%s',
    "2024-03-22 00:00:00",
    "2024-13-01 00:00:00+0000",
    "2024-03-22 24:00:00+0000",
    "2024-03-22 00:00:00+1801",
    "2024-03-22 00:00:00+0000\n",
]
OUTPUTS = [
    None,
    "",
    ' Step 1: no "#a" in "b 2" or "\t',
    "Step 22: slow\r\nat 3",
    "\nlate",
    "٣ x",
]
EDGE_CASE_COUNTS = [None, None, -(2**31), 2**31 - 1]

# Dates around month and week boundaries, the 30-day limits and the models' training cutoffs.
DAYS = [
    "02-22",
    "02-23",
    "02-24",
    "02-29",
    "03-01",
    "03-10",
    "03-11",
    "03-17",
    "03-18",
    "03-23",
]


def generate_tables(seed):
    """Generate rows for each of the five input tables."""
    rng = Random(seed)
    staged_runs = [_random_run(rng, f"r{i}") for i in range(160)]
    return {
        "testresults": staged_runs,
        "export_lines": _random_export_lines(rng),
        "stored_statistics": _random_statistics(rng, staged_runs),
        "run_reports": _random_reports(rng, staged_runs),
        "lookups": _random_lookups(rng),
    }


def _random_timestamp(rng, days=DAYS):
    return utc(f"2024-{rng.choice(days)}") + timedelta(
        hours=rng.choice([0, 0, 1, 2, 6, 12, 12, 23, 24]),
        seconds=rng.choice([0, 0, 0, 1, 899, 900, 1800, 3599]),
        milliseconds=rng.choice([0, 0, 0, 1, 999]),
    )


def _maybe_replace(rng, value, replacements=(None,), probability=0.06):
    return rng.choice(replacements) if rng.random() < probability else value


def _random_url(rng, site):
    host = rng.choice(["", "www."]) + rng.choice([site, site, *DOMAINS])
    path = rng.choice(["", "/", "/a", "/a", "/a?x=1", "/7/b/8#top"])
    return _maybe_replace(
        rng, f"{rng.choice(['http', 'https'])}://{host}{path}", EDGE_CASE_URLS
    )


def _random_capture(rng):
    def maybe_corrupt(value):
        return _maybe_replace(rng, value, INVALID_JSON_FIELD_VALUES, 0.03)

    def make_object(**fields):
        return maybe_corrupt(
            {
                name: maybe_corrupt(v)
                for name, v in fields.items()
                if rng.random() > 0.02
            }
        )

    def make_cookies():
        return [
            make_object(name=rng.choice(["id", "ID", ""]))
            for _ in range(rng.randrange(3))
        ]

    def make_entry():
        tz = timezone(timedelta(minutes=rng.choice([0, 60, -330])))
        start = utc("2024-03-01") + timedelta(
            microseconds=rng.randrange(12) * 10_000 + 999
        )
        return {
            "startedDateTime": start.astimezone(tz).isoformat().replace("+00:00", "Z"),
            "time": rng.choice([-5, 0, 0.9, 10, 10, 10.9, 20, 30, 2000]),
            "pageref": maybe_corrupt(rng.choice(["p0", "p1", "p9"])),
            "serverIPAddress": maybe_corrupt(
                rng.choice(["", "", f"10.0.0.{rng.randrange(4000)}"])
            ),
            "request": make_object(
                method=rng.choice(["GET", "GET", "get"]),
                url=rng.choice(urls),
                cookies=make_cookies(),
            ),
            "response": make_object(
                status=rng.choice(
                    [200, 200, 200, 299.9, 0, 302, 302, 399, 404, 500, 599, 600]
                ),
                redirectURL=rng.choice(["", *urls]),
                bodySize=rng.choice([-1, 0, 1024, 5000, 2**31 - 1]),
                content=make_object(
                    size=rng.choice([1023, 1024, 9000]),
                    mimeType=rng.choice(MEDIA_TYPES),
                ),
                cookies=make_cookies(),
            ),
            "timings": make_object(
                blocked=-1, dns=0, connect=0, send=0, wait=10, receive=0, ssl=5
            ),
        }

    site = rng.choice(DOMAINS)
    urls = [_random_url(rng, site) for _ in range(rng.randrange(1, 6))]
    pages = [
        make_object(id=f"p{i // 2}", title=f"Page {i}") for i in range(rng.randrange(5))
    ]
    log = {
        "browser": make_object(name=rng.choice(["Fin", "fin"]), version="1"),
        "pages": maybe_corrupt(pages),
        "entries": [make_entry() for _ in range(rng.randrange(14))],
    }
    text = json.dumps({"log": log}, indent=rng.choice([None, 1]))
    return _maybe_replace(rng, text, MALFORMED_CAPTURES, 0.2)


def _random_run(rng, run_id):
    testcase = _maybe_replace(rng, rng.choice(TESTCASES))
    run_time = _maybe_replace(rng, _random_timestamp(rng, DAYS[-3:]))
    return (
        run_id,
        testcase,
        run_time,
        _random_capture(rng),
        rng.choice([None, True, False]),
    )


def _random_export_line(rng):
    record = {
        "id": f"r{rng.randrange(130, 200)}",
        "testcaseId": rng.choice(TESTCASES),
        "datetimeRun": f"{_random_timestamp(rng, DAYS[-2:]):%Y-%m-%d %H:%M:%S}",
        "exitCode": "0",
        "output": rng.choice(OUTPUTS),
        "har": _random_capture(rng),
    }
    invalid_values = [*INVALID_JSON_FIELD_VALUES, "2024-02-30 00:00:00"]
    text = json.dumps(
        {
            name: _maybe_replace(rng, value, invalid_values)
            for name, value in record.items()
        }
    )
    malformed_lines = [
        text[:40],
        f"[{text}]",
        text + ",,",
        text + text,
        ",",
        "",
        "]",
        "Warning: slow",
    ]
    return _maybe_replace(
        rng, text + rng.choice([",", ",", "", " ,\r"]), malformed_lines, 0.15
    )


def _random_export_lines(rng):
    rows = []
    for export_id in range(1, 9):
        lines = [rng.choice(["[", " [\t", ""])]
        lines += [_random_export_line(rng) for _ in range(rng.randrange(30))]
        lines += rng.choice([["]"], ["]\r", " "], []])
        rows += [
            (export_id, line_no, utc("2024-04-01"), text)
            for line_no, text in enumerate(lines, start=1)
        ]
    rng.shuffle(rows)
    return rows


def _random_statistics(rng, staged_runs):
    keys = [(rng.choice(TESTCASES), _random_timestamp(rng)) for _ in range(1500)]
    keys += [
        (testcase, ts)
        for _, testcase, ts, *_ in staged_runs[::3]
        if None not in (testcase, ts)
    ]
    rows_by_key = {}
    for testcase, ts in keys:
        bucket = (
            f"{ts + timedelta(days=_maybe_replace(rng, 0, (-1, 1), 0.15)):%Y-%m-%d}"
        )
        bucket = _maybe_replace(
            rng, bucket, ("", "2024-02-30", "2024-03-1", "n/a"), 0.01
        )
        run_id = _maybe_replace(
            rng, f"r{rng.randrange(900)}", (None, 'q"\\\n\x01é\U0001f600')
        )
        runtime = _maybe_replace(
            rng, rng.randrange(30) * 100, (None, -1, 3_600_000, 2**31 - 1)
        )
        counts = [
            _maybe_replace(rng, rng.choice([0, 0, 1, 3]), EDGE_CASE_COUNTS)
            for _ in range(3)
        ]
        rows_by_key[testcase, bucket, ts] = (
            testcase,
            bucket,
            ts,
            run_id,
            runtime,
            *counts,
        )
    return list(rows_by_key.values())


def _random_reports(rng, staged_runs):
    run_time_by_id = {
        run_id: run_time for run_id, _, run_time, *_ in staged_runs if run_time
    }
    rows = []
    for report_id in range(1200):
        run_id = f"r{rng.randrange(800)}"
        run_time = run_time_by_id.get(run_id) or _random_timestamp(rng)
        rows.append(
            (
                report_id,
                run_time
                + timedelta(
                    seconds=rng.choice([-0.5, 0, 30, 3600, 3600.001, 3601, 900_000])
                ),
                run_id,
                _maybe_replace(rng, rng.choice(TESTCASES)),
                _maybe_replace(rng, run_time),
                _maybe_replace(
                    rng, rng.choice(["0", "0", "0", "0", "1", "137", "", "00"])
                ),
                rng.choice(OUTPUTS),
                None,
            )
        )
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    return rows


def _random_lookups(rng):
    rows = []
    for lookup_id in range(120):
        tz = timezone(timedelta(minutes=rng.choice([0, 1080, -210, -30])))
        bound = f"{_random_timestamp(rng).astimezone(tz):%Y-%m-%d %H:%M:%S%z}"
        bound = _maybe_replace(rng, bound, (None, "1066-10-14 09:00:00+0000"), 0.3)
        testcase = _maybe_replace(rng, rng.choice(TESTCASES), ("unknown",))
        requested_at = _random_timestamp(rng)
        rows.append(
            (
                lookup_id,
                requested_at,
                testcase,
                _maybe_replace(rng, bound, INVALID_BOUNDS, 0.2),
            )
        )
    return rows + rng.choices(rows, k=20)

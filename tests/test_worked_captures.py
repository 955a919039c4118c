"""Tests for HAR capture reports against hand-computed results. All sites and cookies are synthetic."""

import json
from datetime import date

from pytest import approx

from tests.builders import entry, har, make_report, make_run


def get(address, status=200, **fields):
    return entry(url=f"https://{address}", status=status, **fields)


def make_redirect(source, target, status=302):
    return get(source, status, redirectURL=f"https://{target}/")


def make_entry_with_address(host, ip_address):
    return get(host) | {"serverIPAddress": ip_address}


def with_pages(pages, *entries):
    return json.dumps({"log": {"pages": pages, "entries": entries}})


def make_daily_runs(*entries_per_run):
    """Build runs `r1`, `r2`, ... for one testcase on consecutive days starting March 1."""
    return [
        make_run(f"r{day}", har(*entries), at=f"2024-03-0{day} 12:00")
        for day, entries in enumerate(entries_per_run, start=1)
    ]


def make_run_per_testcase(*entries_per_run):
    """Build one run for each of the testcases `t0`, `t1`, and so on."""
    return [
        make_run(f"r{i}", har(*entries), f"t{i}")
        for i, entries in enumerate(entries_per_run)
    ]


def test_host_performance_ignores_case_port_and_negative_latencies(answer):
    entries = [
        get("A.test:8443/", 499, time=30, bodySize=5),
        get("me@a.test/", 500, time=10, bodySize=-1),
        get("a.test?x", 600, time=-1),
        entry(url="data:text/plain,x"),
    ]
    columns = "host requests responses_4xx responses_5xx body_bytes p50_ms p95_ms"
    result = answer("host_performance", columns, testresults=make_daily_runs(entries))
    assert result == [("a.test", 3, 1, 1, 5, 10, 30)]


def test_reverting_to_previous_addresses_starts_new_version(answer):
    addresses_by_day = [["::9"], [""], ["::9"], ["::9", "::10"], ["::9"]]
    runs = make_daily_runs(
        *(
            [make_entry_with_address("a.test", address) for address in addresses]
            for addresses in addresses_by_day
        )
    )
    result = answer(
        "host_address_history", "valid_from addresses days_seen", testresults=runs
    )
    expected = [(1, "::9", 2), (4, "::10,::9", 1), (5, "::9", 1)]
    assert result == [(date(2024, 3, day), *version) for day, *version in expected]


def test_page_weight_assigns_bytes_to_first_matching_content_type(answer):
    size_by_mime_type = {
        " Text/HTML ; x": 1,
        "image/javascript": 2,
        "image/png": 4,
        None: 8,
        "text/css": -1,
    }
    entries = [
        entry(content={"mimeType": mime_type}, bodySize=size)
        for mime_type, size in size_by_mime_type.items()
    ]
    columns = (
        "requests html_bytes css_bytes script_bytes image_bytes other_bytes total_bytes"
    )
    result = answer(
        "page_weight_by_type", columns, testresults=make_daily_runs(entries, [])
    )
    assert result == [(0, 0, 0, 0, 0, 0, 0), (5, 1, 0, 2, 4, 8, 15)]


def test_pages_are_ordered_by_first_request_and_use_first_title(answer):
    capture = with_pages(
        [
            {"id": "b", "title": "First"},
            {"id": "b", "title": "Second"},
            {"id": "unused"},
        ],
        entry(50, 10) | {"pageref": "a"},
        entry(90, 5, 404) | {"pageref": "b"},
        entry(20, 10) | {"pageref": "b"},
        entry(0, 999),
    )
    columns = "step_no pageref title load_ms error_requests"
    result = answer("page_load_times", columns, testresults=[make_run("r", capture)])
    assert result == [(1, "b", "First", 75, 1), (2, "a", None, 10, 0)]


def test_funnel_denominator_includes_runs_without_pages(answer):
    captures = map(with_pages, [[{}] * 3, [{}], [], "none"])
    runs = [make_run(f"r{i}", capture) for i, capture in enumerate(captures)]
    result = answer(
        "step_funnel", "step_no runs_reaching runs_ending reach_share", testresults=runs
    )
    assert result == [(1, 2, 1, 0.5), (2, 1, 0, 0.25), (3, 1, 1, 0.25)]


def test_still_broken_uses_last_entry_by_position_not_start_time(answer):
    first_entries = [get("a.test/x?1", 404), get("a.test/y"), get("a.test/z", 399)]
    second_entries = [
        get("a.test/x", 599, at_ms=9),
        get("a.test/x#top", None),
        get("a.test/y", 400),
    ]
    columns = "resource requests error_requests last_status still_broken"
    result = answer(
        "broken_resources",
        columns,
        testresults=make_daily_runs(first_entries, second_entries),
    )
    assert result == [
        ("https://a.test/x", 3, 2, None, False),
        ("https://a.test/y", 2, 1, 400, True),
    ]


def test_endpoints_normalize_only_numeric_path_segments(answer):
    latency_by_address = {
        "a.test/1/22": 5,
        "A.test:81/3/4?x": 6,
        "a.test/v1": 11,
        "a.test": 0,
        "a.test/no": -1,
    }
    entries = [get(address, time=ms) for address, ms in latency_by_address.items()]
    result = answer(
        "slowest_endpoints",
        "rank_no endpoint total_ms",
        testresults=make_daily_runs(entries),
    )
    assert result == [
        (1, "a.test/v1", 11),
        (2, "a.test/{n}/{n}", 11),
        (3, "a.test/", 0),
    ]


def test_repeated_downloads_count_only_duplicate_successful_gets_within_run(answer):
    post_entry = entry() | {"request": {"method": "POST", "url": "https://a.test/"}}
    entries = [get("a.test/", bodySize=size) for size in (100, 7, -1)]
    entries += [post_entry, get("a.test/", 304), get("a.test/?x")]
    runs = make_daily_runs(entries, [get("a.test/")])
    result = answer("repeated_downloads", "runs repeats wasted_bytes", testresults=runs)
    assert result == [(1, 2, 7)]


def test_heavy_hitters_exclude_resources_below_frequency_threshold(answer):
    entries = (
        [get("a.test/")] * 997
        + [get(f"a.test/x?{i}") for i in range(3)]
        + [get("a.test/y")]
    )
    columns = "estimated_requests total_requests"
    result = answer(
        "heavy_hitter_resources", columns, testresults=make_daily_runs(entries)
    )
    assert result == [(3, 1001), (997, 1001)]


def test_resource_diff_skips_runs_without_resources(answer):
    latest_entries = [
        get(f"a.test/{path}", time=4) for path in ("kept?1", "kept?2", "new", "Z")
    ]
    runs = make_daily_runs(
        [get("a.test/kept"), get("a.test/gone")],
        [entry(url="about:blank")],
        latest_entries,
    )
    columns = "previous_testresult_id added removed kept first_added runtime_change_ms"
    result = answer("run_resource_diff", columns, testresults=runs)
    assert result == [("r1", 2, 1, 1, "https://a.test/Z", -6)]


def test_request_can_fail_multiple_quality_checks(answer):
    valid_entry = entry(bodySize=0) | {
        "pageref": "p",
        "timings": {"dns": -1, "wait": 10, "ssl": 3},
    }
    runs = [
        make_run(
            "a", with_pages([{"id": "p"}], valid_entry, entry(status="200", url="/"))
        ),
        make_run("b", har()),
    ]
    columns = "runs empty_runs requests no_status no_host unknown_size no_page timing_mismatches"
    assert answer("har_quality_profile", columns, testresults=runs) == [
        (2, 1, 2, 1, 1, 1, 1, 1)
    ]


def test_first_request_with_host_determines_first_party_domain(answer):
    entries = [entry(url="about:blank"), get("www.a.test", at_ms=9), get("img.a.test")]
    entries += [get("x.b.test", time=7, bodySize=3), get("B.test", time=-1)]
    columns = "domain runs requests body_bytes total_ms request_share"
    result = answer("third_party_share", columns, testresults=make_daily_runs(entries))
    assert result == [("b.test", 1, 2, 3, 7, 0.5)]


def test_bundles_require_three_testcases_and_ignore_empty_baskets(answer):
    baskets = ["abc", "abc", "ab", "c", ""]
    runs = make_run_per_testcase(
        *([get(f"{name}.test") for name in ["own", *basket]] for basket in baskets)
    )
    result = answer(
        "third_party_bundles", "bundle testcases support lift", testresults=runs
    )
    assert result == [("a.test,b.test", 3, 0.75, approx(4 / 3))]


def test_failure_risk_counts_status_zero_as_error_but_not_null_status(answer):
    statuses_per_run = [[0, 500], [200, 599], [None], [404], [500]]
    runs = make_run_per_testcase(
        *(
            [get("a.test", status) for status in statuses]
            for statuses in statuses_per_run
        )
    )
    run_reports = [
        make_report(i, f"r{i}", "2024-03-01", exit_code)
        for i, exit_code in enumerate("1110")
    ]
    columns = "troubled_runs troubled_failed calm_runs calm_failed risk_difference"
    result = answer(
        "host_failure_risk", columns, testresults=runs, run_reports=run_reports
    )
    assert result == [(2, 2, 2, 1, 0.5)]


def test_cookie_embedding_sites_exclude_first_party_site(answer):
    set_cookie_entry = get(
        "x.ads.test", cookies=[{"name": "id"}, {"name": "id"}, {"value": "nameless"}]
    )
    send_cookie_entry = get("ads.test")
    send_cookie_entry["request"]["cookies"] = [{"name": "id"}, {"name": "ID"}]
    runs = make_run_per_testcase([get("a.test"), set_cookie_entry], [send_cookie_entry])
    columns = "cookie_name times_set times_sent testcases embedding_sites"
    result = answer("cookie_inventory", columns, testresults=runs)
    assert result == [("ID", 0, 1, 1, 0), ("id", 2, 1, 2, 1)]


def test_hosting_groups_are_transitive_and_ignore_empty_addresses(answer):
    runs = make_run_per_testcase(
        [
            make_entry_with_address("c.test", "::1"),
            make_entry_with_address("b.test", "::1"),
            make_entry_with_address("a.test", ""),
        ],
        [
            make_entry_with_address("b.test", "::2"),
            make_entry_with_address("A.test", "::2"),
        ],
        [
            make_entry_with_address("d.test", "::3"),
            make_entry_with_address("d.test", ""),
        ],
    )
    result = answer(
        "hosting_groups", "group_host group_hosts group_testcases", testresults=runs
    )
    assert result == [("a.test", 3, 2)] * 3 + [("d.test", 1, 1)]


def test_pagerank_redistributes_dangling_node_rank_evenly(answer):
    # At convergence, the scores satisfy a = 0.15 / 2 + 0.85 * b / 2 and a + b = 1.
    runs = make_daily_runs(
        [
            make_redirect("a.test", "b.test"),
            get("b.test"),
            make_redirect("b.test", "www.b.test"),
        ]
    )
    result = answer(
        "domain_rank", "domain in_degree out_degree score", testresults=runs
    )
    assert result == [
        ("a.test", 0, 1, approx(20 / 57)),
        ("b.test", 1, 0, approx(37 / 57)),
    ]


def test_redirect_reachability_spans_runs_and_handles_cycles(answer):
    runs = make_daily_runs(
        [make_redirect("a", "b", 300), make_redirect("b", "a")],
        [make_redirect("b", "c", 399), make_redirect("c", "d", 400)],
    )
    result = answer(
        "redirect_reach", "source_domain target_domain hops", testresults=runs
    )
    assert result == [("a", "b", 1), ("a", "c", 2), ("b", "a", 1), ("b", "c", 1)]


def test_similarity_threshold_is_inclusive(answer):
    pages_per_testcase = [range(10), range(7), range(4, 10), [], []]
    runs = make_run_per_testcase(
        *([get(f"a.test/{page}") for page in pages] for pages in pages_per_testcase)
    )
    result = answer(
        "similar_testcases", "testcase_a testcase_b similarity", testresults=runs
    )
    assert result == [("t0", "t1", 0.7)]

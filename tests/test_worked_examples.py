"""Tests for report boundary conditions against hand-computed results. All sites are synthetic."""

from datetime import timedelta
from itertools import accumulate

from tests.builders import entry, har, make_report, make_run, make_statistics_row, utc


def make_reports(exit_codes):
    return [
        make_report(i, f"r{i}", f"2024-03-01 1{i}:00", exit_code)
        for i, exit_code in enumerate(exit_codes)
    ]


def test_missed_runs_require_gap_above_150_percent_of_usual(answer):
    offsets = accumulate([0, *[100] * 7, 150, 151, 250])
    rows = [
        make_statistics_row("t", str(utc("2024-03-01") + timedelta(seconds=offset)))
        for offset in offsets
    ]
    result = answer(
        "missed_runs", "gap_seconds usual_gap_seconds missed", stored_statistics=rows
    )
    assert result == [(151, 100, 1), (250, 100, 2)]


def test_regression_requires_slowdown_above_20_percent(answer):
    weeks = [("04", 100, 5), ("11", 120, 5), ("18", 145, 5), ("25", 999, 4)]
    rows = [
        make_statistics_row("t", f"2024-03-{day} 0{hour}:00", runtime=runtime)
        for day, runtime, run_count in weeks
        for hour in range(run_count)
    ]
    result = answer(
        "weekly_runtime_regressions", "median_ms regressed", stored_statistics=rows
    )
    assert result == [(120, False), (145, True)]


def test_percentiles_use_nearest_rank_method(answer):
    runtimes = [None, -1, *range(0, 110, 10)]
    rows = [
        make_statistics_row("t", f"2024-03-01 {hour:02}:00", runtime=ms)
        for hour, ms in enumerate(runtimes)
    ]
    result = answer(
        "runtime_percentiles", "timed_runs p50_ms p90_ms p99_ms", stored_statistics=rows
    )
    assert result == [(11, 50, 90, 100)]


def test_daily_summary_counts_untimed_runs_but_excludes_them_from_average(answer):
    runs = [(0, (1, 0, 2)), (30, (None, None, None)), (-1, (4, 0, 1))]
    rows = [
        make_statistics_row("t", f"2024-03-01 0{hour}:00", "r", *metrics)
        for hour, metrics in enumerate(runs)
    ]
    columns = "runs timed_runs avg_runtime_ms responses_2xx responses_5xx runs_with_5xx"
    assert answer("daily_testcase_summary", columns, stored_statistics=rows) == [
        (3, 2, 15, 5, 3, 2)
    ]


def test_host_is_down_at_exactly_50_percent_error_rate(answer):
    def make_capture(statuses):
        return har(
            entry(),
            *(entry(status=status, url="https://cdn.test/") for status in statuses),
        )

    statuses_by_hour = {
        10: [500, 200],
        11: [0],
        12: [599, 404, None],
        13: [503],
        15: [503, 503],
    }
    runs = [
        make_run(str(hour), make_capture(statuses), at=f"2024-03-01 {hour}:30")
        for hour, statuses in statuses_by_hour.items()
    ]
    result = answer("third_party_outages", "requests bad_requests", testresults=runs)
    assert result == [(1, 1), (2, 2), (3, 2)]


def test_incident_ends_only_on_passing_run(answer):
    columns = "first_testresult_id first_exit_code failed_runs recovery_seconds"
    result = answer(
        "outage_incidents", columns, run_reports=make_reports(["0", "00", "", "0", "1"])
    )
    assert result == [("r1", "00", 2, 7200), ("r4", "1", 1, None)]


def test_isolated_failure_requires_passing_runs_before_and_after(answer):
    columns = "runs failed_runs flips lone_failures flip_rate"
    result = answer("flaky_testcases", columns, run_reports=make_reports("101001101"))
    assert result == [(9, 5, 6, 1, 0.75)]


def test_signatures_mask_quoted_text_and_numbers(answer):
    outputs = [' Step 12: no "a1" "\r\nmore', 'Step 3: no "" "\t', None]
    run_reports = [
        make_report(i, f"r{i}", "2024-03-01", "1", "t", output)
        for i, output in enumerate(outputs)
    ]
    result = answer(
        "failure_signatures", "signature failed_runs", run_reports=run_reports
    )
    assert result == [("", 1), ('Step #: no "*" "', 2)]


def test_mixed_content_requires_earlier_https_document_on_same_page(answer):
    capture = har(
        entry(url="http://a.test/before") | {"pageref": "1"},
        entry(url="HTTPS://a.test/", content={"mimeType": "Text/HTML; x"})
        | {"pageref": "1"},
        entry(url="http://a.test/after?x", status=404) | {"pageref": "1"},
        entry(url="http://a.test/other") | {"pageref": "2"},
        entry(url="http://a.test/number") | {"pageref": 1},
    )
    result = answer(
        "mixed_content", "resource requests", testresults=[make_run("r", capture)]
    )
    assert result == [("http://a.test/after", 1)]


def test_one_kib_response_sent_at_full_size_is_flagged_as_uncompressed(answer):
    sizes = [(1024, 1024), (1024, 1023), (1023, 1023), (2048, 0)]
    entries = [
        entry(
            content={"size": content_size, "mimeType": "text/css"}, bodySize=body_size
        )
        for content_size, body_size in sizes
    ]
    columns = "compressible_requests uncompressed_requests body_bytes"
    result = answer(
        "uncompressed_resources", columns, testresults=[make_run("r", har(*entries))]
    )
    assert result == [(2, 1, 1024)]

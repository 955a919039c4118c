"""Tests for reports on stored runs and their pass/fail outcomes against hand-computed results."""

from datetime import date

from pytest import approx

from tests.builders import make_report, make_run, make_statistics_row, utc


def make_rows_per_minute(testcase, runtimes):
    return [
        make_statistics_row(testcase, f"2024-03-01 10:{minute:02}", runtime=ms)
        for minute, ms in enumerate(runtimes)
    ]


def reports(*outcomes):
    """Build one run report per `(time, exit code, testcase)` tuple, with run IDs `r0`, `r1`, and so on."""
    return [make_report(i, f"r{i}", *outcome) for i, outcome in enumerate(outcomes)]


def test_status_totals_group_by_run_time_not_bucket(answer):
    rows = [
        make_statistics_row(
            "t", "2024-02-29 23:59", counts=(6, 1, 1), bucket="2024-03-01"
        ),
        make_statistics_row("t", "2024-03-01 00:00", counts=(None, 0, None)),
    ]
    result = answer(
        "status_totals", "grain run_month runs error_share", stored_statistics=rows
    )
    assert result == [
        ("all", "*", 2, 0.25),
        ("month", "2024-02", 1, 0.25),
        ("month", "2024-03", 1, None),
        ("testcase", "*", 2, 0.25),
        ("testcase_month", "2024-02", 1, 0.25),
        ("testcase_month", "2024-03", 1, None),
    ]


def test_chart_forward_fills_only_values_within_its_time_range(answer):
    runtimes = {
        "02-23 23:59": 7,
        "03-24 20:10": -1,
        "03-24 21:00": 10,
        "03-24 21:59": 30,
    }
    runtimes |= {"03-24 23:30": None, "03-25 00:00": 99}
    rows = [
        make_statistics_row("t", f"2024-{ts}", runtime=ms)
        for ts, ms in runtimes.items()
    ]
    columns = "hour_start runs avg_runtime_ms shown_runtime_ms"
    result = answer("hourly_chart_series", columns, stored_statistics=rows)
    expected = [
        (20, 1, None, None),
        (21, 2, 20, 20),
        (22, 0, None, 20),
        (23, 1, None, 20),
    ]
    assert [(hour_start.hour, *metrics) for hour_start, *metrics in result] == expected


def test_slowest_runs_break_ties_by_lowest_testcase_id(answer):
    rows = [
        *make_rows_per_minute("m", range(200, 209)),
        *make_rows_per_minute("a", [100, None]),
        *make_rows_per_minute("Z", [100]),
    ]
    columns = "rank_no testcase_id runtime_milliseconds"
    result = answer("slowest_runs_per_day", columns, stored_statistics=rows)
    assert result == [
        *((rank, "m", 209 - rank) for rank in range(1, 10)),
        (10, "Z", 100),
    ]


def test_rolling_window_excludes_run_exactly_one_day_earlier(answer):
    runs = [
        ("01 10:00:00", 900, None),
        ("01 10:00:01", 60, None),
        ("02 10:00:00", 10, None),
    ]
    runs.append(("02 10:00:00", 20, "2024-03-03"))
    rows = [
        make_statistics_row("t", f"2024-03-{ts}", runtime=ms, bucket=bucket)
        for ts, ms, bucket in runs
    ]
    columns = "runtime_milliseconds window_runs window_avg_ms window_max_ms"
    result = answer("rolling_runtime", columns, stored_statistics=rows)
    assert result == [
        (10, 3, 30, 60),
        (20, 3, 30, 60),
        (60, 2, 480, 900),
        (900, 1, 900, 900),
    ]


def test_outliers_require_more_than_five_deviations_from_median(answer):
    runtimes = [49, 50, *[90] * 7, 100, 100, *[110] * 7, 150, 151]
    rows = make_rows_per_minute("t", runtimes) + make_rows_per_minute(
        "few", runtimes[:19]
    )
    rows += make_rows_per_minute("steady", [100] * 19 + [900])
    columns = "testcase_id median_ms deviation_ms score"
    result = answer("runtime_outliers", columns, stored_statistics=rows)
    assert result == [("t", 100, 10, -5.1), ("t", 100, 10, 5.1)]


def test_change_point_requires_three_days_per_side_and_breaks_ties_by_earliest_day(
    answer,
):
    runtimes_by_testcase = {
        "flat": [5] * 8,
        "late": [10] * 6 + [40] * 2,
        "short": [1, 1, 1, 9, 9],
    }
    rows = [
        make_statistics_row(testcase, f"2024-03-0{day} 10:00", runtime=ms)
        for testcase, runtimes in runtimes_by_testcase.items()
        for day, ms in enumerate(runtimes, start=1)
    ]
    columns = "testcase_id change_day mean_before_ms mean_after_ms"
    result = answer("runtime_change_points", columns, stored_statistics=rows)
    assert result == [
        ("flat", date(2024, 3, 4), 5, 5),
        ("late", date(2024, 3, 6), 10, 30),
    ]


def test_back_to_back_runs_are_not_concurrent(answer):
    minutes_by_start = {"09:59": 2, "10:00": 5, "10:01": 1, "10:02": 0}
    rows = [
        make_statistics_row("t", f"2024-03-01 {start}", runtime=60_000 * minutes)
        for start, minutes in minutes_by_start.items()
    ]
    result = answer(
        "peak_concurrent_runs", "started_runs peak_runs peak_at", stored_statistics=rows
    )
    assert result == [(1, 1, utc("2024-03-01 09:59")), (2, 2, utc("2024-03-01 10:00"))]


def test_downtime_is_attributed_entirely_to_start_month(answer):
    run_reports = reports(
        ("2024-02-29 17:00", "0"), ("2024-02-29 23:00", "1"), ("2024-03-01 01:00", "0")
    )
    columns = "run_month pass_share observed_seconds down_seconds uptime_share"
    result = answer("availability_report", columns, run_reports=run_reports)
    assert result == [("2024-02", 0.5, 28_800, 7200, 0.75), ("2024-03", 1, 0, 0, None)]


def test_failure_counts_against_error_budget_for_30_days(answer):
    run_reports = reports(
        ("2024-03-01 10:00", "1"), ("2024-03-30 10:00", "0"), ("2024-03-31 10:00", "0")
    )
    result = answer(
        "error_budget_burn", "run_day burn_rate budget_used", run_reports=run_reports
    )
    assert [row[1:] for row in result] == [(100, 100), (0, 50), (0, 0)]


def test_spike_requires_more_than_twice_baseline_failure_rate(answer):
    exit_codes_by_hour = {10: "111000000000", 11: "111000", 12: "1110"}
    run_reports = reports(
        *(
            (f"2024-03-01 {hour}:00", exit_code, f"t{i}")
            for hour, exit_codes in exit_codes_by_hour.items()
            for i, exit_code in enumerate(exit_codes)
        )
    )
    result = answer(
        "fleet_failure_spikes",
        "testcases baseline_share is_spike",
        run_reports=run_reports,
    )
    assert result == [(4, approx(1 / 3), True), (6, 0.25, False), (12, None, False)]


def test_null_5xx_count_neither_extends_nor_ends_error_streak(answer):
    hourly_errors = enumerate([4, 0, 1, None, 3, 0, None, 2])
    rows = [
        make_statistics_row("t", f"2024-03-01 0{hour}:00", counts=(1, 0, count_5xx))
        for hour, count_5xx in hourly_errors
    ]
    columns = "episode_no runs responses_5xx worst_5xx"
    assert answer("server_error_episodes", columns, stored_statistics=rows) == [
        (1, 2, 4, 3)
    ]


def test_silent_server_errors_count_duplicate_runs_once(answer):
    hourly_errors = enumerate(
        [("r0", 0), ("r0", 2), ("r1", 1), ("r2", None), ("r3", 0)]
    )
    rows = [
        make_statistics_row("t", f"2024-03-01 0{hour}:00", run_id, 1, (1, 0, count_5xx))
        for hour, (run_id, count_5xx) in hourly_errors
    ]
    run_reports = reports(*(("2024-03-01", exit_code) for exit_code in "01010"))
    columns = "passed_clean passed_with_5xx failed_clean failed_with_5xx silent_share"
    result = answer(
        "silent_server_errors", columns, stored_statistics=rows, run_reports=run_reports
    )
    assert result == [(0, 1, 1, 1, 0.5)]


def test_reconciliation_assigns_first_matching_state(answer):
    hourly_run_ids = enumerate(["r0", "r2", "r2", "twice", "twice", "R1", None])
    result = answer(
        "reconcile_runs",
        "testresult_id state stored_rows",
        stored_statistics=[
            make_statistics_row("t", f"2024-03-01 0{hour}:00", run_id)
            for hour, run_id in hourly_run_ids
        ],
        testresults=[make_run("r2"), make_run("waiting", capture="")],
        run_reports=reports(*[("2024-03-01", None)] * 3),
    )
    assert result == [
        ("R1", "unreported", 1),
        ("r1", "lost", 0),
        ("r2", "restaged", 2),
        ("twice", "stored_repeatedly", 2),
        ("waiting", "pending", 0),
    ]


def test_health_board_excludes_testcases_with_only_lookups(answer):
    now = utc("2024-03-02")
    result = answer(
        "testcase_health_board",
        "testcase_id stored_rows staged_runs last_failed lookup_count",
        stored_statistics=make_rows_per_minute("a", [1, 2]),
        testresults=[make_run("x", capture="", testcase="b")],
        run_reports=reports(("2024-03-01", "0", "a"), ("2024-03-01", "1", "a")),
        lookups=[(1, now, "a", None), (1, now, "a", None), (2, now, "A", None)],
    )
    assert result == [("a", 2, 0, True, 1), ("b", 0, 1, None, 0)]


def test_first_report_with_exactly_one_hour_lag_is_not_late(answer):
    arrivals = enumerate(
        [("a", "11:00:00"), ("b", "11:00:01"), ("c", "09:59:59"), ("a", "20:00")]
    )
    run_reports = [
        make_report(
            i, run_id, "2024-03-01 10:00", received=f"2024-03-01 {arrival_time}"
        )
        for i, (run_id, arrival_time) in arrivals
    ]
    columns = "runs late_runs early_runs p50_lag_seconds max_lag_seconds"
    assert answer("report_arrival_lag", columns, run_reports=run_reports) == [
        (3, 1, 1, 3600, 3601)
    ]


def test_largest_bucket_breaks_ties_by_lowest_testcase_id(answer):
    bucket_sizes = {"a": 1, "b": 2, "c": 3, "d": 3}
    rows = [
        row
        for testcase, size in bucket_sizes.items()
        for row in make_rows_per_minute(testcase, [1] * size)
    ]
    columns = "stored_rows testcases p50_rows max_rows largest_testcase_id"
    assert answer("bucket_size_profile", columns, stored_statistics=rows) == [
        (9, 4, 2, 3, "c")
    ]

"""Tests for root cause analysis of simulated incidents. All sites and messages are synthetic."""

from pyspark.sql import functions as F

from harvane.catalog import QUERIES
from harvane.plans.reliability.causes import CAUSES, find_root_causes
from tests.builders import (
    entry,
    make_df,
    har,
    make_report,
    make_run,
    make_statistics_row,
)
from tests.comparison import collect_sorted_rows, run_reference_sql


def test_simultaneous_incidents_are_grouped_by_cause(spark):
    def make_capture(site, site_status=200, cdn_status=200):
        return har(
            entry(status=site_status, url=f"https://www.{site}.example/"),
            entry(status=cdn_status, url="https://js.cdn.example/app.js"),
        )

    failures = [
        ("a1", "2024-03-01 10:00", "124", "a", "Step 1: gave up waiting"),
        (
            "a2",
            "2024-03-01 14:00",
            "1",
            "a",
            'Step 1: script "app.js" never became ready',
        ),
        ("a3", "2024-03-01 15:00", "0", "a", ""),
        ("b1", "2024-03-01 13:30", "124", "b", "Step 2: gave up waiting"),
        ("c1", "2024-03-01 10:05", "137", "c", ""),
        ("d1", "2024-03-01 11:55", "1", "d", "Browser process 7 went away"),
        ("e1", "2024-03-01 20:00", "137", "e", ""),
        ("f1", "2024-03-01 10:00", "1", "f", ""),
        (
            "g1",
            "2024-03-01 10:10",
            "1",
            "g",
            'Step 1: could not open "https://www.down.example/"',
        ),
        ("h1", "2024-03-01 10:00", "1", "h", 'Step 3: nothing matches "#buy"'),
        ("i1", "2024-03-01 10:00", "1", "i", None),
    ]
    captures = [
        make_run("a1", make_capture("one", cdn_status=503), "a"),
        make_run("b1", make_capture("two", cdn_status=0), "b"),
        make_run("f1", make_capture("down", site_status=502), "f"),
        make_run("h1", make_capture("fine", cdn_status=500), "h"),
    ]
    causes_df = find_root_causes(
        make_df(
            spark,
            "run_reports",
            [make_report(i, *row) for i, row in enumerate(failures)],
        ),
        make_df(spark, "testresults", captures),
        make_df(
            spark,
            "stored_statistics",
            [make_statistics_row("i", "2024-03-01", "i1", counts=(0, 0, 2))],
        ),
    )
    columns = (
        "first_testresult_id",
        "likely_cause",
        "suspect",
        "testcases",
        "failed_runs",
    )
    assert collect_sorted_rows(causes_df.select(*columns)) == [
        ("a1", "third_party", "cdn.example", 2, 3),
        ("c1", "browser", "browser fleet", 2, 2),
        ("e1", "browser", "browser fleet", 1, 1),
        ("f1", "own_site", "down.example", 2, 2),
        ("h1", "test_script", "fine.example", 1, 1),
        ("i1", "own_site", "testcase i", 1, 1),
    ]


def test_every_incident_is_in_exactly_one_group(spark, awkward_dir):
    groups_df = QUERIES["incident_root_causes"](spark, awkward_dir)
    valid_groups_df = groups_df.filter(
        groups_df.likely_cause.isin(*CAUSES) & groups_df.confidence.between(0, 1)
    )
    failed_run_counts = run_reference_sql(awkward_dir, "outage_incidents")[
        "failed_runs"
    ].to_pylist()
    totals = valid_groups_df.agg(F.sum("incidents"), F.sum("failed_runs")).first()
    assert tuple(totals) == (len(failed_run_counts), sum(failed_run_counts))


def diagnose(spark, outputs, captures=()):
    """Return root cause groups for testcases that each fail once in the same minute with the given outputs."""
    reports = [
        make_report(i, f"r{i}", "2024-03-01 10:00", "1", f"t{i}", output)
        for i, output in enumerate(outputs)
    ]
    staged_runs = [
        make_run(f"r{i}", capture, f"t{i}") for i, capture in enumerate(captures)
    ]
    return find_root_causes(
        make_df(spark, "run_reports", reports),
        make_df(spark, "testresults", staged_runs),
        make_df(spark, "stored_statistics", []),
    ).collect()


def test_uses_correlated_failures_and_trailing_log_lines_with_low_confidence_fallback(
    spark,
):
    correlated_outputs = [f"Grid node {i} has melted" for i in range(50)]
    long_output = (
        'Opened "https://fine.example/"\n' * 199
        + 'Bad gateway at "https://www.down.example/"'
    )
    groups = {
        row.likely_cause: row
        for row in diagnose(spark, [*correlated_outputs, long_output, "Odd weather"])
    }
    assert {cause: (row.suspect, row.testcases) for cause, row in groups.items()} == {
        "browser": ("browser fleet", 50),
        "own_site": ("down.example", 1),
        "test_script": ("testcase t51", 1),
    }
    assert groups["test_script"].confidence < 0.4 < 0.6 < groups["browser"].confidence


def test_attributes_failures_to_shared_third_party_not_first_failing_one(spark):
    captures = [
        har(
            entry(url=f"https://site{i}.example/"),
            entry(status=500, url=f"https://ads{i}.example/"),
            entry(status=503, url="https://pay.example/"),
        )
        for i in range(6)
    ]
    (group,) = diagnose(spark, ["The till is silent"] * 6, captures)
    assert (group.likely_cause, group.suspect, group.testcases) == (
        "third_party",
        "pay.example",
        6,
    )

"""Tests for run statistics, rejection reasons and capture sampling."""

import json
from collections import Counter
from math import sqrt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from harvane.plans.analysis import retention, statistics
from harvane.plans.analysis.captures import parse_captures
from harvane.schemas import METRICS
from tests.builders import entry, make_df, har, make_run, utc
from tests.comparison import collect_sorted_rows
from tests.harness import physical_plan, session_settings

DAY_MS = 86_400_000

VALID_CAPTURE_CASES = {
    "a gap counts": (har(entry(0, 10), entry(2436, 15, 400)), (2451, 1, 1, 0)),
    "the first request ends last": (
        har(entry(0, 2000, 400), entry(1000, 4, 400)),
        (2000, 0, 2, 0),
    ),
    "a junk status": (har(entry(0, 10, "foo"), entry(2000, 15, 400)), (2015, 0, 1, 0)),
    "class boundaries": (
        har(
            *(
                entry(0, 1, s)
                for s in (0, 199, 200, 299, 300, 399, 400, 499, 500, 599, 600)
            )
        ),
        (1, 2, 2, 2),
    ),
    "a quoted status": (har(entry(status="200")), (10, 0, 0, 0)),
    "a nested status": (har(entry(status={"a": [1]}), entry(time=20)), (20, 1, 0, 0)),
    "a negative time": (har(entry(time=-1)), (-1, 1, 0, 0)),
    "fractions are cut": (har(entry(0.9, 10.9, 299.9)), (10, 1, 0, 0)),
    "mixed offsets": (
        har(entry(), entry(time=5, start="2024-03-01T13:00:01+01:00")),
        (1005, 2, 0, 0),
    ),
    "the longest runtime": (har(entry(time=2**31 - 1)), (2**31 - 1, 1, 0, 0)),
    "no entries": (har(), (-1, 0, 0, 0)),
    "null entries": ('{"log":{"entries":null}}', (-1, 0, 0, 0)),
    "no log": ("{}", (-1, 0, 0, 0)),
    "an array": ("[]", (-1, 0, 0, 0)),
    "JSON null": ("null", (-1, 0, 0, 0)),
    "a repeated name": ('{"log":{"entries":7,"entries":[]}}', (-1, 0, 0, 0)),
}

# These captures are intentionally corrupted.
INVALID_CAPTURE_CASES = {
    "cut": ('{"log":', "not_json"),
    "empty": ("", "not_json"),
    "trailing text": (har(entry()) + " done", "not_json"),
    "entries are an object": ('{"log":{"entries":{}}}', "bad_entries"),
    "entries end up a number": ('{"log":{"entries":[],"entries":7}}', "bad_entries"),
    "an entry is a number": (har(entry(start="soon"), 7), "bad_entries"),
    "an entry is null": (har(None), "bad_entries"),
    "one bad start": (har(entry(time=None), entry(start="soon")), "bad_start"),
    "a quoted time": (har(entry(), entry(time="10")), "bad_time"),
    "a huge time": (har(entry(time=2**31)), "bad_time"),
    "a clock jump": (har(entry(), entry(30 * DAY_MS)), "overflow"),
}


@pytest.fixture(scope="module")
def examples(spark):
    runs = [
        make_run(name, capture)
        for name, (capture, _) in (VALID_CAPTURE_CASES | INVALID_CAPTURE_CASES).items()
    ]
    return make_df(
        spark,
        "testresults",
        [*runs, ("no testcase", None, utc("2024-03-01"), "", None)],
    )


def test_computes_metrics_for_valid_runs(examples):
    rows = (
        statistics.run_statistics(examples).select("testresult_id", *METRICS).collect()
    )
    assert {row[0]: row[1:] for row in rows} == {
        name: case[1] for name, case in VALID_CAPTURE_CASES.items()
    }


def test_invalid_runs_are_rejected_with_first_matching_reason(examples):
    rejected_rows = statistics.rejected_runs(examples).collect()
    expected = INVALID_CAPTURE_CASES | {"no testcase": ("", "null_field")}
    assert {
        row.testresult_id: (row.har, row.reject_reason) for row in rejected_rows
    } == expected


def test_day_bucket_uses_run_date_not_request_date(spark):
    runs = [
        make_run("a", at="2015-01-02 23:59:59"),
        make_run("b", at="2015-11-18 00:00:00"),
    ]
    statistics_df = statistics.run_statistics(make_df(spark, "testresults", runs))
    assert collect_sorted_rows(statistics_df.select("day_bucket")) == [
        ("2015-01-02",),
        ("2015-11-18",),
    ]


def test_parse_captures_raises_on_unknown_field(examples):
    with pytest.raises(ValueError, match="colour"):
        parse_captures(examples, "colour")


ENTRIES = st.builds(
    entry, st.integers(0, 10**6), st.integers(-5, 10**5), st.integers(0, 700)
)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(st.lists(ENTRIES, min_size=1))
def test_metrics_are_independent_of_entry_order_and_whitespace(spark, entries):
    reformatted_har = json.dumps(
        {"log": {"entries": entries[::-1]}}, indent=2, sort_keys=True
    )
    runs_df = make_df(
        spark,
        "testresults",
        [make_run("a", har(*entries)), make_run("b", reformatted_har)],
    )
    first, second = statistics.run_statistics(runs_df).select(*METRICS).collect()
    assert first == second
    assert sum(first[1:]) <= len(entries)


def test_sample_is_unbiased_deterministic_and_preserves_full_captures(spark):
    runs = [
        make_run(f"{size}-{i:02}", testcase=f"t{size}", at=f"2024-03-01 12:{i:02}")
        for size in range(1, 60)
        for i in range(size)
    ]
    runs += [
        make_run("unsound", "", "t1"),
        make_run("next day", testcase="t1", at="2024-03-02 00:00"),
    ]
    sample_df = retention.sample_captures(make_df(spark, "testresults", runs))
    reordered_df = retention.sample_captures(
        make_df(spark, "testresults", runs[::-1]).repartition(5)
    )
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(reordered_df)

    sampled_rows = (
        sample_df.filter("day_bucket = '2024-03-01'").orderBy("testresult_id").collect()
    )
    sample_counts = Counter()
    for row in sampled_rows:
        sample_counts[row.testcase_id] += 1
        assert (row.sample_no, row.har) == (
            sample_counts[row.testcase_id],
            har(entry()),
        )
        assert row.weight == row.stratum_runs / min(row.stratum_runs, 3)
        assert row.testcase_id == f"t{row.stratum_runs}"
    assert sample_counts == {f"t{size}": min(size, 3) for size in range(1, 60)}
    relative_ranks = [
        (row.datetime_run.timestamp() / 60 % 60 + 0.5) / row.stratum_runs
        for row in sampled_rows
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) < 1 / sqrt(
        len(relative_ranks)
    )


def test_sample_applies_group_limit_before_single_capture_shuffle(spark, awkward_dir):
    staged_df = spark.read.parquet(f"{awkward_dir}/testresults.parquet")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_above_capture_scan = physical_plan(
            retention.sample_captures(staged_df)
        ).partition("FileScan")[0]
    assert plan_above_capture_scan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan_above_capture_scan.partition("Exchange")[2]

"""Tests for single lookups and the exact JSON responses returned to clients."""

from datetime import timedelta

import pytest

from harvane.plans.serving import latest, lookups, responses
from harvane.schemas import RUN_TIME
from tests.awkward_data import INVALID_BOUNDS
from tests.builders import make_df, make_statistics_row, utc
from tests.comparison import collect_sorted_rows
from tests.harness import physical_plan

AS_OF = utc("2024-01-15 06:00")


@pytest.fixture(scope="module")
def series(spark):
    rows = [
        make_statistics_row("shop", "2023-12-16 05:59:59", "too old"),
        make_statistics_row("shop", "2023-12-16 06:00:00", "oldest"),
        make_statistics_row("shop", "2024-01-01 01:32:12", "first"),
        make_statistics_row(
            "shop", "2024-01-01 02:32:12", "second", None, (15, None, None)
        ),
        make_statistics_row("shop", "2024-01-15 23:59:59", "later today"),
        make_statistics_row("shop", "2024-01-16 00:00:00", "tomorrow"),
        make_statistics_row("Shop", "2024-01-01 01:32:12", "other testcase"),
    ]
    return make_df(spark, "stored_statistics", rows)


@pytest.mark.parametrize(
    ("testcase", "since", "expected"),
    [
        ("shop", latest.DEFAULT_SINCE, ["later today", "second", "first", "oldest"]),
        (
            "shop",
            "0001-01-01 00:00:00+1800",
            ["later today", "second", "first", "oldest"],
        ),
        ("shop", "2024-01-01 01:32:12+0000", ["later today", "second", "first"]),
        ("shop", "2024-01-01 07:32:13+0600", ["later today", "second"]),
        ("shop", "2024-01-16 00:59:59+0100", ["later today"]),
        ("shop", "2024-01-16 00:00:00+0000", []),
        ("shop", "9999-12-31 23:59:59-1800", []),
        ("unknown", latest.DEFAULT_SINCE, []),
    ],
)
def test_latest_statistics_are_sorted_newest_first(series, testcase, since, expected):
    rows = latest.latest_statistics(series, testcase, AS_OF, since).collect()
    assert [(row.row_no, row.testresult_id) for row in rows] == list(
        enumerate(expected, start=1)
    )


@pytest.mark.parametrize(
    "since", [*INVALID_BOUNDS, "2024-01-01 00:00:60+0000", "2024-01-01 00:00:00Z"]
)
def test_rejects_malformed_lower_bound(series, since):
    with pytest.raises(ValueError, match="Invalid minTestresultDatetimeRun format"):
        latest.latest_statistics(series, "shop", AS_OF, since)


def test_response_bodies_match_expected_json(spark, series):
    lookup_rows = [
        (1, utc("2024-01-02"), "shop", "2024-01-01 00:00:00+0000"),
        (2, AS_OF, "unknown", None),
        (3, AS_OF, "shop", "2030-01-01 00:00:00+0000"),
        (4, AS_OF, "shop", 'fo"o\x1f'),
    ]
    bodies = {}
    for lookup_id, _, status, chunk in collect_sorted_rows(
        responses.build_response_chunks(make_df(spark, "lookups", lookup_rows), series)
    ):
        bodies[lookup_id, status] = bodies.get((lookup_id, status), "") + chunk
    assert bodies == {
        (
            1,
            200,
        ): '[{"testresultId":"second","testresultDatetimeRun":"2024-01-01 02:32:12+0000",'
        '"runtimeMilliseconds":0,"numberOf200":15,"numberOf400":0,"numberOf500":0},'
        '{"testresultId":"first","testresultDatetimeRun":"2024-01-01 01:32:12+0000",'
        '"runtimeMilliseconds":100,"numberOf200":1,"numberOf400":0,"numberOf500":0}]',
        (2, 200): "[]",
        (3, 200): "[]",
        (4, 400): '{"message":"Invalid minTestresultDatetimeRun format. You provided '
        "'fo\\\"o\\u001F', use yyyy-MM-dd HH:mm:ssZ (e.g. 2016-01-02 03:04:05+0600)\"}",
    }


def test_batch_lookups_match_single_lookups_across_slice_boundaries(spark):
    start = utc("2024-01-13 22:00")
    run_times = [
        start + timedelta(seconds=20 * i) for i in range(4 * lookups.ROWS_PER_SLICE)
    ]
    statistics_df = make_df(
        spark,
        "stored_statistics",
        [make_statistics_row("shop", f"{ts:%F %T}") for ts in run_times],
    )
    slice_boundary = len(run_times) - lookups.ROWS_PER_SLICE
    bounds = [
        f"{run_times[i]:%F %T%z}"
        for i in (5, slice_boundary - 1, slice_boundary, slice_boundary + 1)
    ]
    lookups_df = make_df(
        spark,
        "lookups",
        [(lookup_id, AS_OF, "shop", bound) for lookup_id, bound in enumerate(bounds)],
    )
    assert collect_sorted_rows(lookups.answer_lookups(lookups_df, statistics_df)) == [
        (lookup_id, *row)
        for lookup_id, bound in enumerate(bounds)
        for row in collect_sorted_rows(
            latest.latest_statistics(statistics_df, "shop", AS_OF, bound)
        )
    ]


@pytest.mark.parametrize(
    ("runs", "calls", "passes"),
    [(50, 50, 1), (5000, 1, 1 + 3), (1, 5000, 3)],
    ids=["no day is busy", "one day is busy", "all days are busy"],
)
def test_only_hot_buckets_are_ranked_per_hour(spark, monkeypatch, runs, calls, passes):
    plans = []

    def record_plan_and_materialize(df, materialize=lookups.materialize):
        df.collect()
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(lookups, "materialize", record_plan_and_materialize)
    run_times = [
        utc("2024-01-14 23:00") - timedelta(seconds=10 * i) for i in range(runs)
    ]
    statistics_df = make_df(
        spark,
        "stored_statistics",
        [make_statistics_row("shop", f"{ts:%F %T}") for ts in run_times],
    )
    lookups_df = make_df(
        spark, "lookups", [(i, AS_OF, "shop", None) for i in range(calls)]
    )
    result_df = lookups.answer_lookups(lookups_df, statistics_df).select(
        "lookup_id", "row_no", RUN_TIME
    )
    assert collect_sorted_rows(result_df) == [
        (i, *row) for i in range(calls) for row in enumerate(run_times, 1)
    ]
    # Ranking takes one window pass for regular buckets and three for hot buckets.
    assert "".join(plans).count("Window [") == passes


@pytest.mark.parametrize("max_whole_bucket", [0, 3, 100])
def test_edge_case_rows_give_same_results_in_hot_and_regular_buckets(
    spark, monkeypatch, max_whole_bucket
):
    monkeypatch.setattr(lookups, "MAX_WHOLE_BUCKET", max_whole_bucket)
    statistics_rows = [
        make_statistics_row("shop", "2024-01-15 01:00", "today"),
        make_statistics_row(
            "shop", "2024-01-14 23:00", "filed late", bucket="2024-01-15"
        ),
        make_statistics_row("shop", "2024-01-14 23:30", "twice"),
        make_statistics_row("shop", "2024-01-14 23:30", "twice"),
        make_statistics_row("blog", "2024-01-15 01:00", "not asked for"),
        make_statistics_row(None, "2024-01-15 01:00", "no testcase"),
        ("shop", None, utc("2024-01-15 02:00"), "no bucket", 1, 1, 0, 0),
        ("shop", "2024-01-15", None, "no time", 1, 1, 0, 0),
    ]
    lookup_rows = [
        (1, AS_OF, "shop", None),
        (1, AS_OF, "shop", None),
        (2, AS_OF, "shop", "2024-01-14 23:30:00+0000"),
        (3, AS_OF, "shop", "2030-01-01 00:00:00+0000"),
        (4, AS_OF, None, None),
        (5, None, "shop", None),
    ]
    lookups_df = make_df(spark, "lookups", lookup_rows)
    statistics_df = make_df(spark, "stored_statistics", statistics_rows)
    result_df = lookups.answer_lookups(lookups_df, statistics_df).select(
        "lookup_id", "row_no", "testresult_id"
    )
    assert collect_sorted_rows(result_df) == [
        *(
            (1, *row)
            for row in enumerate(["today", "filed late", "twice", "twice"], start=1)
        ),
        *((2, *row) for row in enumerate(["today", "twice", "twice"], start=1)),
    ]
    closing_chunks_df = (
        responses.build_response_chunks(lookups_df, statistics_df)
        .filter("chunk = ']'")
        .select("lookup_id", "chunk_no")
    )
    assert collect_sorted_rows(closing_chunks_df) == [
        (1, 5),
        (2, 4),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_publish_overwrites_previous_export(spark, series, tmp_path):
    responses.publish_daily_arrays(responses.build_daily_arrays(series), str(tmp_path))
    special_chars_id = 'a\n,"statistics":}'
    arrays_df = responses.build_daily_arrays(
        make_df(
            spark,
            "stored_statistics",
            [make_statistics_row(special_chars_id, "2024-05-05", special_chars_id)],
        )
    )
    export = responses.publish_daily_arrays(arrays_df, str(tmp_path))
    assert export.partitions() == ["2024-05-05"]
    assert collect_sorted_rows(
        responses.read_daily_arrays(export)
    ) == collect_sorted_rows(arrays_df)

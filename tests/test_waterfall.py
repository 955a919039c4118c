"""Tests for request chains within a run, which can be arbitrarily long."""

from harvane.plans.traffic import waterfall
from tests.builders import entry, make_df, har, make_run
from tests.comparison import collect_sorted_rows

LENGTH = 20_000


def test_handles_long_redirect_chain(spark):
    redirects = (
        entry(3 * i, 2, 302, f"/{i}", redirectURL=f"/{i + 1}") for i in range(LENGTH)
    )
    runs_df = make_df(spark, "testresults", [make_run("r", har(*redirects))])
    assert collect_sorted_rows(waterfall.resolve_redirect_chains(runs_df)) == [
        ("r", 1, LENGTH, LENGTH - 1, f"/{LENGTH - 1}", 302, True, 2 * LENGTH)
    ]
    assert collect_sorted_rows(waterfall.find_critical_path(runs_df)) == [
        ("r", LENGTH, 2 * LENGTH, LENGTH - 1, 1, None, 2)
    ]
    assert collect_sorted_rows(waterfall.compute_busy_time(runs_df)) == [
        ("r", 3 * LENGTH - 1, 2 * LENGTH, LENGTH - 1, 1, 1)
    ]


def test_redirect_chains_converge_and_only_follow_later_requests(spark):
    capture = har(
        entry(0, 1, 200, "/end"),
        entry(0, 2, 301, "/a", redirectURL="/via"),
        entry(0, -4, 302, "/b", redirectURL="/via"),
        entry(0, 8, 307, "/via", redirectURL="/end"),
        entry(0, 16, 404, "/end"),
        entry(0, 32, 302, "/loop", redirectURL="/loop"),
    )
    assert collect_sorted_rows(
        waterfall.resolve_redirect_chains(
            make_df(spark, "testresults", [make_run("r", capture)])
        )
    ) == [
        ("r", 2, 5, 2, "/end", 404, False, 26),
        ("r", 3, 5, 2, "/end", 404, False, 24),
        ("r", 6, 6, 0, "/loop", 302, True, 32),
    ]

"""Tests for per-source mixing targets and the pivotal rounding of copy counts."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from harvane.llm import mixing
from tests.builders import make_df
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, random_text

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def test_pivotal_rounding_preserves_expected_values_and_total():
    copies = [0.3, 1.5, 0.9, 1.25]
    sizes = [10, 3, 40, 7]
    draws = np.array(
        [
            mixing.apply_pivotal_rounding(copies, sizes, Random(seed), False)
            for seed in range(4000)
        ]
    )
    assert draws @ sizes == pytest.approx(np.dot(copies, sizes))
    assert (draws % 1 != 0).sum(axis=1).max() == 1
    assert draws.mean(axis=0) == pytest.approx(copies, abs=0.03)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = make_documents(
        spark, [(1, "x", source) for source in ("b", None, "ä", "B", "a", "a")]
    )
    weights = dict(mixing.assign_cyclic_weights(docs_df, (5, 2, 1)).collect())
    assert weights == {"B": 5, "a": 2, "b": 1, "ä": 5, None: 2}


def test_capped_source_excess_is_redistributed_regardless_of_row_order(spark):
    rows = [
        (i, random_text(i, 5 + i % 2 * 10), "abbbcccccc"[i // 10]) for i in range(100)
    ]
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("a", 5.0), ("b", 1.0), ("c", 2.0)])
    plan, reordered_plan = (
        sorted(
            mixing.with_copy_counts(
                make_documents(spark, input_rows), weights_df, fan_in=8
            ).collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert plan == reordered_plan
    # Source a is capped at 200 of the 1,500 words. The remainder is split 1:2 between b and c.
    for source, target in {"a": 200, "b": 1300 / 3, "c": 2600 / 3}.items():
        source_rows = [row for row in plan if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) < 15
    assert {row.copies for row in plan} == {1, 2}


def test_copy_counts_include_all_edge_case_rows(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS, "size", "key", "_key", "weight")
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 1.0), (None, None)])
    plan_df = mixing.with_copy_counts(docs_df, weights_df)
    plan = plan_df.collect()
    assert Counter((row.doc_id, row.text, row.source) for row in plan) == Counter(
        EDGE_CASE_ROWS
    )
    for row in plan:
        assert row["size"] == len((row.text or "").encode().split())
        assert row.taken == row.copies * row["size"] <= 2 * row["size"]
        assert row.key == row["_key"] == row.weight == "mine"
    assert mixing.explode_copies(plan_df).count() == sum(row.copies for row in plan)


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, [])
    assert (
        mixing.with_copy_counts(
            docs_df, mixing.assign_cyclic_weights(docs_df, (1,))
        ).collect()
        == []
    )

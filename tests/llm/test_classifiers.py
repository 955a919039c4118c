"""Tests for the toxicity and quality classifiers. The insults and junk text are synthetic."""

from pathlib import Path
from random import Random

import numpy as np
import pytest

from harvane.llm import quality, queries, toxicity
from harvane.llm.block_max import BlockMaxIndex
from harvane.llm.corpus import read_corpus
from tests.builders import make_df
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, random_text

LABELS_SCHEMA = "doc_id BIGINT, mark INT"
EDGE_CASE_LABELS = [(None, 1), (9001, 0), (9002, None), (9005, 7), (404, 1), (0, 0)]


def make_toxic_text(seed):
    return f"{random_text(seed, 30)} Snarg, blorf! {random_text(-seed, 30)}"


def junk(seed):
    return " ".join(
        Random(seed).choices(["$$$", "CLICK", "1234", "###", "WIN!!"], k=60)
    )


@pytest.mark.parametrize("k", [1, 10, 500])
def test_block_max_search_matches_brute_force_including_ties(k):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 4, (330, 40)) * (rng.random((330, 40)) < 0.1).astype(float)
    sparse = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(sparse[:300], n_terms=40, block_size=4)
    for query, row in zip(sparse[300:], dense[300:]):
        scores = dense[:300] @ row
        top_k = [i for i in np.argsort(-scores, kind="stable")[:k] if scores[i]]
        positions, actual_scores = index.nearest(query, k)
        assert (positions.tolist(), actual_scores.tolist()) == (
            top_k,
            scores[top_k].tolist(),
        )


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_per_class_recall_on_held_out_documents(spark, sample_dir, query, label):
    # The smaller datasets have too few held-out toxic documents to measure recall.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = read_corpus(spark, data_dir, "labels")
    predictions = (
        query(spark, data_dir).filter("held_out").join(labels, "doc_id").collect()
    )
    for y_true in (0, 1):
        assert (
            np.mean(
                [row.predicted == y_true for row in predictions if row[label] == y_true]
            )
            >= 0.8
        )


def test_detects_toxicity_at_end_of_long_text_and_handles_edge_cases(spark):
    train_rows = [
        (i, make_toxic_text(i) if i % 2 else random_text(i), "a") for i in range(80)
    ]
    test_rows = [
        (100, make_toxic_text(100), "a"),
        (101, random_text(101, 30_000) + " blorf snarg", "a"),
    ]
    docs = make_documents(
        spark, train_rows + test_rows + EDGE_CASE_ROWS, "score", "label", "_computed"
    )
    labels = make_df(
        spark, LABELS_SCHEMA, [(i, i % 2) for i in range(80)] + EDGE_CASE_LABELS
    )
    scored = toxicity.with_toxicity(
        docs, toxicity.fit_toxicity(docs, labels, "mark")
    ).collect()
    assert [row.score >= 0.5 for row in scored[80:]] == [True, True] + [False] * len(
        EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score <= 1 and row.label == row["_computed"] == "mine"
        for row in scored
    )
    assert [neighbor.label for neighbor in scored[80].evidence] == [1] * 10
    assert all(row.evidence == [] for row in scored if not row.text)


def test_quality_scores_full_text_and_handles_edge_cases(spark):
    train_rows = [(i, random_text(i) if i % 2 else junk(i), "a") for i in range(80)]
    mostly_junk = " ".join([random_text(101, 400), *map(junk, range(200))])
    test_rows = [(100, random_text(100), "a"), (101, mostly_junk, "a")]
    docs = make_documents(
        spark, train_rows + test_rows + EDGE_CASE_ROWS, "score", "label", "_computed"
    )
    labels = make_df(
        spark, LABELS_SCHEMA, [(i, i % 2) for i in range(80)] + EDGE_CASE_LABELS
    )
    scored = quality.with_quality(
        docs, quality.fit_quality(docs, labels, "mark")
    ).collect()
    assert len(scored) == 82 + len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.label == row["_computed"] == "mine"
        for row in scored
    )
    scores = {row.doc_id: row.score for row in scored}
    assert min(scores[100], scores[9004]) > 0.7 and scores[101] < 0.3
    assert scores[9001] == scores[9002] == 0


@pytest.mark.parametrize(
    "fit, score, expected",
    [
        (toxicity.fit_toxicity, toxicity.with_toxicity, 0),
        (quality.fit_quality, quality.with_quality, 1),
    ],
)
def test_model_trained_on_empty_tables_accepts_all_documents(
    spark, fit, score, expected
):
    model = fit(make_documents(spark, []), make_df(spark, LABELS_SCHEMA, []), "mark")
    assert score(make_documents(spark, []), model).collect() == []
    assert (
        score(make_documents(spark, [(1, "some text", "a")]), model).first().score
        == expected
    )

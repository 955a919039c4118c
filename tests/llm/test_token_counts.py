"""Tests for incremental token counts, checked against re-encoding the full text."""

import os
from random import Random

import pytest

from harvane.llm import token_counts
from harvane.llm.token_counts import CountedText, Tokenizer
from tests.builders import make_df
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, random_text

EDIT_LOG_SCHEMA = "doc_id BIGINT, edit_no INT, start INT, deleted INT, inserted STRING"
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "'",
    "'ll",
    "s",
    "word",
    " the",
    "42",
    ".",
    ",",
    "é",
    "語",
    "😀",
]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return Tokenizer()


@pytest.mark.parametrize("segment_chars", [2, 16, 256])
def test_incremental_count_matches_full_recount_after_each_edit(
    tokenizer, monkeypatch, segment_chars
):
    monkeypatch.setattr(token_counts, "SEGMENT_CHARS", segment_chars)
    rng = Random(segment_chars)
    for length in (0, 1, 30, 600):
        counted_text = CountedText(
            tokenizer, "".join(rng.choices(TEXT_FRAGMENTS, k=length))
        )
        for _ in range(200):
            inserted = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 3, 60])))
            start = rng.randint(-2, len(counted_text.text) + 2)
            counted_text.edit(start, rng.choice([0, 1, 5, 120]), inserted)
            assert counted_text.n_tokens == tokenizer.count(counted_text.text)


def test_edit_reencodes_only_nearby_segments(tokenizer):
    text = random_text(1, 20_000)
    counted_text = CountedText(tokenizer, text, CountedText(tokenizer, text).tree)
    counted_text.edit(50_000, 3, "new")
    assert 0 < counted_text.encoded_chars < 4 * token_counts.SEGMENT_CHARS


def test_edit_log_is_applied_in_order_with_edge_case_rows(spark, tokenizer):
    docs_df = make_documents(
        spark, [(1, "Hello world", "a"), *EDGE_CASE_ROWS], "n_tokens", "edits", "_owner"
    )
    edit_log = [
        (1, 2, 99, None, "!"),
        (1, 1, 0, 5, "Bye"),
        (1, 1, 0, 5, "Bye"),
        (None, 1, 0, 0, "x"),
    ]
    counted_df = token_counts.with_token_counts(docs_df, tokenizer)
    assert counted_df.first().n_tokens == 2
    with_edits_df = token_counts.with_edits(
        counted_df, make_df(spark, EDIT_LOG_SCHEMA, edit_log)
    )
    edited_rows = token_counts.apply_edits(with_edits_df, tokenizer).collect()
    expected = ["Bye world!", *(text for _, text, _ in EDGE_CASE_ROWS)]
    assert sorted((row.text for row in edited_rows), key=str) == sorted(
        expected, key=str
    )
    assert all(row.n_tokens == tokenizer.count(row.text or "") for row in edited_rows)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        token_counts.with_token_counts(make_documents(spark, []), tokenizer).collect()
        == []
    )

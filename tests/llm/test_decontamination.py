"""Test decontamination against a brute-force n-gram comparison. The benchmark is synthetic."""

import re
from collections import Counter

import pytest

from harvane.llm import decontamination
from tests.builders import make_df
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, random_text

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
PASSAGE = random_text("passage", 13)
BENCHMARK_ITEMS = [
    (10, f"{PASSAGE} {random_text('more', 8)}"),
    (9, PASSAGE),
    (9, PASSAGE),
    (3, "Twice, OVER"),
    (None, "another text"),
    (4, "?!"),
    (5, None),
    (6, "aaaaaaaa1bbbbbbbb"),
]


def reference_overlap(text):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = tokenize(item)
        ngram_size = min(len(item), 13)
        ngrams = [
            item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1) if item
        ]
        for i in range(len(words)):
            if words[i : i + ngram_size] in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 150])
def test_hits_match_brute_force_with_single_or_sharded_broadcast(
    spark, max_broadcast_bytes
):
    words = PASSAGE.split()
    texts = [
        f"{random_text(1, 247)} {PASSAGE}",
        f"{random_text(1, 248)} {PASSAGE}",
        f"{BENCHMARK_ITEMS[0][1]}; {'-'.join(words).title()}",
        " ".join(words[:12]),
        words[12],
        "aaaaaaaa2bbbbbbbb",
    ]
    rows = [(i, text, "a") for i, text in enumerate(texts)] + EDGE_CASE_ROWS
    annotated = decontamination.with_contamination(
        make_documents(spark, rows, "spans", "n_hit", "item_id"),
        make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in annotated.collect()
    )
    assert actual == Counter(
        (doc_id, *reference_overlap(text)) for doc_id, text, _ in rows
    )
    assert [reference_overlap(text)[-1] for text in texts[:2]] == [True, False]


def test_removes_contaminated_spans_or_documents(spark):
    rows = [(1, f"Früher: {PASSAGE}. Später.", "a"), (2, "Clean.", "a"), (3, None, "a")]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    annotated = decontamination.with_contamination(
        make_documents(spark, rows), benchmark
    )
    cleaned = [
        row.text
        for row in decontamination.remove_contaminated_spans(annotated).collect()
    ]
    assert cleaned == ["Früher: . Später.", "Clean.", None]
    assert [
        row.doc_id for row in decontamination.drop_contaminated(annotated).collect()
    ] == [2, 3]


@pytest.mark.parametrize("rows, items", [([], BENCHMARK_ITEMS), (EDGE_CASE_ROWS, [])])
def test_no_hits_when_either_table_is_empty(spark, rows, items):
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)
    annotated = decontamination.with_contamination(
        make_documents(spark, rows), benchmark
    )
    assert [row.n_hit for row in annotated.collect()] == [0] * len(rows)

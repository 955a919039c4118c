"""Tests that each pipeline stage affects only the rows it targets. The corpus is synthetic."""

from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from harvane.llm.corpus import read_corpus
from harvane.sources.scratch import materialize
from tests.builders import make_arrow_table
from tests.llm.texts import DOCUMENTS_SCHEMA, random_text

FOOTER = random_text("footer", 8)


def write_corpus(output_dir, rows=(), labels=(), benchmark_items=()):
    """Write the three corpus tables. Documents get two extra columns that collide with operator column names."""
    rows = [(*row, "xx", row[1] and len(row[1]) or 0, "mine", "mine") for row in rows]
    tables = {
        "documents": (
            f"{DOCUMENTS_SCHEMA}, lang STRING, n_chars BIGINT, score STRING, size STRING",
            rows,
        ),
        "labels": ("doc_id BIGINT, quality INT", labels),
        "benchmark": ("item_id BIGINT, text STRING", benchmark_items),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    clean_rows = [(i, f"{random_text(i)}\n{FOOTER}", f"s{i % 6}") for i in range(40)]
    low_quality_rows = [
        (i, "".join(Random(i).choices("$#!07 ", k=300)), "s0") for i in range(40, 70)
    ]
    injected_rows = [
        (70, None, "s0"),
        (71, "", "s0"),
        (72, random_text(0).replace(" ", "  "), "s1"),
        (73, f"{random_text(73)} {random_text('exam', 20)}", "s1"),
        (74, random_text(74, 30_000), None),
        (None, random_text(75), "s2"),
        clean_rows[1],
    ]
    labels = [(i, int(i < 40)) for i in range(70)]
    corpus_dir = write_corpus(
        tmp_path,
        clean_rows + low_quality_rows + injected_rows,
        labels,
        [(1, random_text("exam", 20))],
    )

    docs_df = read_corpus(spark, corpus_dir, "documents")
    stage_rows = {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        stage_rows[name] = docs_df.collect()
        assert docs_df.columns == columns + ["copy_no"] * (name == "mixing")
        assert all(row.score == row["size"] == "mine" for row in stage_rows[name])
        assert all(row.n_chars == len(row.text) for row in stage_rows[name])

    stage_ids = {
        name: {row.doc_id for row in rows} for name, rows in stage_rows.items()
    }
    expected_ids = {*range(40), 74, None}
    assert stage_ids["quality"] == stage_ids["line_dedup"] == expected_ids | {72, 73}
    assert [row.doc_id for row in stage_rows["line_dedup"] if FOOTER in row.text] == [0]
    assert stage_ids["near_dedup"] == expected_ids | {73}
    assert stage_ids["decontamination"] == expected_ids and len(
        stage_rows["decontamination"]
    ) == len(expected_ids)
    assert stage_ids["mixing"] == expected_ids and {
        row.copy_no for row in stage_rows["mixing"]
    } == {1, 2}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []

"""Tests for boilerplate line removal, checked against exact distinct-site counts."""

import re
from collections import Counter, defaultdict

import pytest

from harvane.llm.line_dedup import remove_boilerplate
from tests.harness import physical_plan
from tests.llm.texts import EDGE_CASE_ROWS, make_documents


def reference_line_dedup(rows, min_sites):
    def normalize_line(line):
        return line.replace("\r", "").strip(" ")

    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in filter(None, map(normalize_line, (text or "").split("\n"))):
            sites_by_line[line].add(site)
    for doc_id, text, _ in rows:
        lines = text.split("\n") if text else []
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[normalize_line(line)]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("min_sites, sketch_bits", [(5, 12), (100, 6)])
def test_threshold_is_exact_with_low_precision_sketches(spark, min_sites, sketch_bits):
    site_counts = (4, 5, 6, 98, 99, 100, 101, 250)

    def make_page(site):
        shared_lines = [
            f"{' ' * (site % 2)}on {n} sites\r" for n in site_counts if site < n
        ]
        return "\n".join([f"own {site}", "", *shared_lines, f"own {site}"])

    rows = [
        (site, make_page(site), f"s{site}" if site else None) for site in range(250)
    ]
    rows += (
        [(i, "one site, many pages", "s1") for i in range(300, 500)]
        + rows[:2]
        + EDGE_CASE_ROWS
    )
    docs_df = make_documents(spark, rows, "line", "_key", "n_removed")
    cleaned_df = remove_boilerplate(
        docs_df, min_sites=min_sites, sketch_bits=sketch_bits
    )
    actual = cleaned_df.select("doc_id", "text", "n_lines", "n_removed").collect()
    assert Counter(map(tuple, actual)) == Counter(reference_line_dedup(rows, min_sites))
    assert not re.search("Python|Arrow|Pandas", physical_plan(cleaned_df))


def test_keep_first_retains_one_copy_of_duplicated_text(spark):
    docs_df = make_documents(
        spark, [(i, "mirrored", f"s{i}") for i in (None, 3, 1, 2, 4)]
    )
    cleaned_df = remove_boilerplate(docs_df, keep_first=True).select("doc_id", "text")
    assert dict(cleaned_df.collect()) == {None: "", 1: "mirrored", 2: "", 3: "", 4: ""}


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents(spark, [])).collect() == []

"""Tests for URL filter rules and the fallback classifier. All hosts are synthetic."""

import re

import pytest

from harvane.llm.queries import URL_RULES
from harvane.llm.url_filter import fit_url_model, with_url_verdict
from tests.builders import make_df
from tests.harness import physical_plan
from tests.llm.texts import WORDS

LABELLED_URLS_SCHEMA = "url STRING, blocked BOOLEAN"
LONG_PATH = "/" + "x" * 50_000

URL_CASES = [
    (
        "https://A.Example.NET/en/1?q=/de/",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.com/de/#top", "example.com", "/de/", "example.com/de/", "block"),
    ("x://org/fr/http://a.net/", "org", "/fr/http://a.net/", "org/fr/", "allow"),
    ("https://example.net?/en/", "example.net", "", None, "allow"),
    ("https://Ü.example.net:80/", "Ü.example.net:80", "/", None, "allow"),
    (f"https://internet{LONG_PATH}", "internet", LONG_PATH, None, "allow"),
    *((url, "", "", None, "allow") for url in ("example.net/", "", None, None)),
]


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = make_df(
        spark, "url STRING, host STRING", [(url, "mine") for url, *_ in URL_CASES]
    )
    model = fit_url_model(make_df(spark, LABELLED_URLS_SCHEMA, []))
    classified_df = with_url_verdict(pages_df, model, URL_RULES).drop("block_score")
    assert [tuple(row) for row in classified_df.collect()] == URL_CASES
    assert with_url_verdict(pages_df.limit(0), model, URL_RULES).collect() == []


def test_model_classifies_unseen_urls_without_python_udfs_or_shuffle(spark):
    templates = {
        "{}-casino.example/a": True,
        "{}.example/pills/": True,
        "{}.example/news/": False,
    }
    rows = [
        (f"https://{template.format(word)}", blocked)
        for word in WORDS
        for template, blocked in templates.items()
    ]
    model = fit_url_model(
        make_df(spark, LABELLED_URLS_SCHEMA, [*rows[:300], (None, True), ("x", None)])
    )
    classified_df = with_url_verdict(
        make_df(spark, LABELLED_URLS_SCHEMA, rows[300:]).coalesce(2), model
    )
    assert all(
        (row.verdict == "block") == row.blocked for row in classified_df.collect()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(classified_df))


@pytest.mark.parametrize("blocked, verdict", [(True, "block"), (False, "allow")])
def test_model_trained_on_single_class_predicts_that_class(spark, blocked, verdict):
    model = fit_url_model(
        make_df(spark, LABELLED_URLS_SCHEMA, [("https://a.example/", blocked)])
    )
    pages_df = make_df(spark, "url STRING", [("https://b.example/",)])
    assert with_url_verdict(pages_df, model).first().verdict == verdict

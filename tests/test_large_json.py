"""Test that JSON validation is independent of document size and nesting depth.

The edge-case captures and injection payloads are synthetic.
"""

import pytest

from harvane.plans.analysis.captures import parse_captures
from harvane.plans.ingest.exports import classify_lines
from tests.builders import (
    entry,
    make_export,
    make_df,
    har,
    make_export_record,
    make_run,
)
from tests.comparison import collect_sorted_rows

OVERSIZED_OBJECT = {"text": "x" * 21_000_000}


def make_nested_json(depth):
    return '[{"a":"]}\\"","b":' * depth + "1" + "},2]" * depth


def with_member(document, value, name="extra"):
    return f'{{"{name}":{value},{document[1:]}'


def make_injection_payloads(document):
    return [document + ',{"__closing__":1}]} not json', '0],"__values__":[' + document]


@pytest.mark.parametrize("fields", [(), ("status", "pageref", "method", "cookies_set")])
def test_capture_validation_is_independent_of_selected_fields(spark, fields):
    mistyped_entry = entry(status="foo", cookies=[1, {}])
    valid_captures = [
        har(entry(content=OVERSIZED_OBJECT)),
        har(entry(status="foo", content=OVERSIZED_OBJECT) | {"pageref": "1"}),
        with_member(har(mistyped_entry), "9" * 1200),
        *(
            with_member(har(mistyped_entry), make_nested_json(depth))
            for depth in (31, 499, 20_000)
        ),
        har(entry(status="deep")).replace('"deep"', make_nested_json(20_000)),
    ]
    not_json = [
        *make_injection_payloads(har(entry())),
        "[" * 100_000,
        with_member(har(), make_nested_json(900) + "x"),
    ]
    bad_entries = ['{"log":{"entries":{"a":' + make_nested_json(900) + "}}}"]
    captures_by_reason = {
        None: valid_captures,
        "not_json": not_json,
        "bad_entries": bad_entries,
    }
    runs = [
        make_run(str(reason), capture)
        for reason, captures in captures_by_reason.items()
        for capture in captures
    ]
    parsed_df = parse_captures(make_df(spark, "testresults", runs), *fields)
    rows = parsed_df.select(
        "testresult_id", "reject_reason", "runtime_milliseconds"
    ).collect()
    assert [str(row.reject_reason) for row in rows] == [
        row.testresult_id for row in rows
    ]
    assert [row.runtime_milliseconds for row in rows if not row.reject_reason] == [
        10
    ] * len(valid_captures)


def test_accepts_large_and_deeply_nested_lines_and_rejects_injection_payloads(spark):
    lines = [
        make_export_record("long", har(entry(content=OVERSIZED_OBJECT))),
        with_member(make_export_record("deep"), make_nested_json(20_000), "output"),
        *make_injection_payloads(make_export_record("forged")),
    ]
    classified_df = classify_lines(
        make_df(spark, "export_lines", make_export(1, *lines))
    )
    assert collect_sorted_rows(
        classified_df.select("line_no", "testresult_id", "reject_reason")
    ) == [
        (1, "long", None),
        (2, "deep", None),
        (3, None, "not_object"),
        (4, None, "not_object"),
    ]

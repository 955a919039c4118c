"""Tests for URL, timestamp and strict JSON column expressions.

The URLs, their usernames and the corrupted documents are synthetic test data.
"""

import json
from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from harvane.functions import http, times
from harvane.functions.json_values import LeafType, parse_json_column
from tests.builders import make_df, utc


def evaluate_expression(spark, data_type, values, expression):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(expression("value").alias("out")).toArrow()["out"].to_pylist()


def assert_maps(spark, expression, cases, data_type="STRING"):
    assert (
        dict(zip(cases, evaluate_expression(spark, data_type, cases, expression)))
        == cases
    )


def test_host_is_lowercased_without_userinfo_or_port(spark):
    cases = {
        "HTTPS://Shop.Example": "shop.example",
        "http://a@b:c@shop.example:8080/x@y": "shop.example",
        "http://shop.example?next=a@b": "shop.example",
        "http://shop.example:#x": "shop.example:",
        "http://shop.example:80a/": "shop.example:80a",
        "http://[::1]:80/": "[::1]",
        "http://BÜCHER.example/": "bücher.example",
        "http://user@:80/": None,
        "http:///path": None,
        " http://shop.example/": None,
        "data:image/png;base64,AAAA": None,
        None: None,
    }
    assert_maps(spark, http.host_of, cases)


def test_long_url_authority_does_not_overflow_stack(spark):
    url = "http://" + "a:b@" * 100_000 + "x:" * 100_000 + "1/"
    assert evaluate_expression(
        spark, "STRING", [url], lambda c: length(http.host_of(c))
    ) == [199_999]


def test_endpoint_masks_only_fully_numeric_segments(spark):
    cases = {
        "https://Shop.example:443": "shop.example/",
        "https://shop.example?x=/1": "shop.example/",
        "http://shop.example/1/22/v3/4x/5?id=6": "shop.example/{n}/{n}/v3/4x/{n}",
        "http://shop.example//Item/٣/": "shop.example//Item/٣/",
        "/relative/1": None,
    }
    assert_maps(spark, http.endpoint_of, cases)


def test_parse_request_start_requires_valid_timestamp_with_offset(spark):
    cases = {
        "2024-02-29T23:59:59Z": utc("2024-02-29 23:59:59"),
        "2024-03-01T06:10:43.4+01:00": utc("2024-03-01 05:10:43.4"),
        "2024-03-01T00:00:00.123456-18:00": utc("2024-03-01 18:00:00.123456"),
        "2024-03-01T00:00:00.1234567Z": None,
        "2024-03-01T00:00:00.Z": None,
        "2024-03-01T00:00:00+18:01": None,
        "2024-03-01T00:00:00+01:60": None,
        "2024-03-01T00:00:00+0100": None,
        "2024-03-01T00:00:00": None,
        "2024-03-01T24:00:00Z": None,
        "2024-03-01T23:59:60Z": None,
        "2023-02-29T00:00:00Z": None,
        "2024-03-01T00:00:00Z\n": None,
    }
    assert_maps(spark, times.parse_request_start, cases)


@pytest.mark.parametrize(
    ("expression", "moment", "expected"),
    [
        (times.day_bucket, "2024-03-01 00:00:00", "2024-03-01"),
        (times.day_bucket, "1969-12-31 23:59:59.999", "1969-12-31"),
        (times.utc_month, "2024-02-29 23:59:59", "2024-02"),
        (times.week_start, "2024-03-10 23:59:59", date(2024, 3, 4)),
        (times.format_utc, "2024-03-10 02:30:00.999", "2024-03-10 02:30:00+0000"),
    ],
)
def test_date_functions_use_utc_regardless_of_session_timezone(
    spark, expression, moment, expected
):
    assert evaluate_expression(spark, "TIMESTAMP", [utc(moment)], expression) == [
        expected
    ]


LEAVES = {
    "a.n": LeafType.NUMBER,
    "a.t": LeafType.TEXT,
    "b[].n": LeafType.NUMBER,
    "b[].b[].t": LeafType.TEXT,
}


def reference_read_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    def typed_or_none(value, *types):
        return value if type(value) in types else None

    def read_object(node, reader):
        return reader(node) if isinstance(node, dict) else None

    def read_array(node, reader):
        return (
            [read_object(item, reader) for item in node]
            if isinstance(node, list)
            else None
        )

    def read_number(node):
        return {"n": typed_or_none(node.get("n"), int, float)}

    def read_string(node):
        return {"t": typed_or_none(node.get("t"), str)}

    def read_root(node):
        return {
            "a": read_object(node.get("a"), lambda a: read_number(a) | read_string(a)),
            "b": read_array(
                node.get("b"),
                lambda b: read_number(b) | {"b": read_array(b.get("b"), read_string)},
            ),
        }

    try:
        return {
            "is_json": True,
            "value": read_object(
                json.loads(text, parse_constant=reject_constant), read_root
            ),
        }
    except ValueError:
        return {"is_json": False, "value": None}


def assert_matches_python_json(spark, texts):
    cases = {text: reference_read_json(text) for text in texts}
    assert_maps(spark, lambda column: parse_json_column(column, LEAVES), cases)


def test_json_parsing_is_strict_and_keeps_last_duplicate_key(spark):
    invalid_json = [
        "",
        " ",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        '{}],"x":[1',
        "[1,]",
        "01",
        "NaN",
    ]
    invalid_json += ["{'a':1}", '{"x":"a\tb"}', '{"x":"\\q"}', "\ufeff{}", "{}\x0b"]
    invalid_json += ['{"x":1,}', "/**/1"]
    assert not any(reference_read_json(text)["is_json"] for text in invalid_json)
    type_cases = [
        '{"a":{"n":"1","t":1}}',
        '{"a":{"n":1e2,"t":"1e2"}}',
        '{"a":{"t":-1.5E+3}}',
    ]
    type_cases += [
        '{"a":{"n":"NaN","t":"{"}}',
        '{"a":"","b":""}',
        '{"a":[{"n":1}],"b":{"n":1}}',
    ]
    type_cases += [
        '{"a":{"t" :\n [ 1 ]}}',
        '{"a":{"t":-1e400}}',
        '{"A":{"n":1}}',
        ' \r\n"text"\t',
    ]
    duplicate_key_cases = [
        '{"a":{"n":1,"n":"x"}}',
        '{"a":{"t":1,"t":"x"}}',
        '{"a":{"n":1},"a":{"t":"y"}}',
    ]
    assert_matches_python_json(spark, invalid_json + type_cases + duplicate_key_cases)


def json_objects(values):
    members = st.tuples(st.sampled_from("aabbntx"), values).map(
        lambda m: f'"{m[0]}":{m[1]}'
    )
    return st.lists(members, max_size=4).map(lambda parts: "{" + ",".join(parts) + "}")


def json_arrays(values):
    return st.lists(values, max_size=3).map(lambda parts: "[" + ", ".join(parts) + "]")


JSON_SCALARS = st.sampled_from(r'null true 7 -0.5 1e3 "" "7" "true" "\u00e9\/"'.split())
JSON_DOCUMENTS = json_objects(
    st.recursive(
        JSON_SCALARS,
        lambda inner: json_objects(inner) | json_arrays(inner),
        max_leaves=12,
    )
)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(JSON_DOCUMENTS, min_size=20, max_size=20))
def test_json_parsing_matches_python_on_valid_truncated_and_corrupted_documents(
    spark, documents
):
    truncated = [text[:i] for text in documents for i in range(len(text))]
    corrupted = [
        text[:i] + text[i + 1 :] for text in documents for i in range(len(text))
    ]
    assert_matches_python_json(spark, documents + truncated + corrupted)

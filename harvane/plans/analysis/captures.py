"""Validate HTTP Archive (HAR) captures and parse them into typed requests.

Every job that reads capture contents calls `parse_captures` with the fields it needs. Each capture
is parsed once, in the task that scans it, and unrequested fields are skipped.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    exists,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    unix_millis,
    when,
    zeroifnull,
)

from harvane.functions.columns import ColumnOrName, at_least_zero, bind_once
from harvane.functions.http import domain_of, host_of, media_type_of, resource_of
from harvane.functions.json_values import (
    LeafType,
    has_json_path,
    json_text,
    parse_json_column,
)
from harvane.functions.times import parse_request_start
from harvane.operators.keyed import with_column_no_pushdown
from harvane.session import configure

# Sentinel runtime for a run with no requests.
NO_RUNTIME = -1
MAX_RUNTIME = 2**31 - 1

# Request timing phases, in order. The `ssl` timing is included in `connect`.
PHASES = ("blocked", "dns", "connect", "send", "wait", "receive")

RUN_COLUMNS = ("testresult_id", "testcase_id", "datetime_run")


class FieldSpec(NamedTuple):
    """The JSON path, leaf type and conversion function of a capture field."""

    path: str
    leaf: LeafType
    convert: Callable[[Column], Column] = lambda value: value

    def read(self, node: Column) -> Column:
        """Extract and convert the field, resolving its path relative to the parsed `node`."""
        path_parts = self.path.replace("[]", "").split(".")
        return self.convert(reduce(Column.getField, path_parts, node))


def _truncate_to_int(number: Column) -> Column:
    """Truncate a number toward zero, returning null on INT overflow."""
    return number.try_cast("int")


def _to_byte_count(number: Column) -> Column:
    return at_least_zero(_truncate_to_int(number)).cast("long")


def _parse_epoch_ms(text: Column) -> Column:
    return unix_millis(parse_request_start(text))


def _coalesce_empty_array(values: Column) -> Column:
    return coalesce(values, array())


def _variants_to_strings(variants: Column) -> Column:
    return _coalesce_empty_array(transform(variants, json_text))


# Request-level fields, with paths relative to an element of `log.entries`.
REQUEST_FIELDS = {
    "start_ms": FieldSpec("startedDateTime", LeafType.RAW, _parse_epoch_ms),
    "duration_ms": FieldSpec("time", LeafType.NUMBER, _truncate_to_int),
    "pageref": FieldSpec("pageref", LeafType.VARIANT, json_text),
    "address": FieldSpec("serverIPAddress", LeafType.TEXT),
    "method": FieldSpec("request.method", LeafType.TEXT),
    "url": FieldSpec("request.url", LeafType.TEXT),
    "host": FieldSpec("request.url", LeafType.TEXT, host_of),
    "resource": FieldSpec("request.url", LeafType.TEXT, resource_of),
    "cookies_sent": FieldSpec(
        "request.cookies[].name", LeafType.TEXT, _coalesce_empty_array
    ),
    "status": FieldSpec("response.status", LeafType.NUMBER, _truncate_to_int),
    "redirect_url": FieldSpec("response.redirectURL", LeafType.TEXT),
    "body_size": FieldSpec("response.bodySize", LeafType.NUMBER, _truncate_to_int),
    "body_bytes": FieldSpec("response.bodySize", LeafType.NUMBER, _to_byte_count),
    "content_size": FieldSpec(
        "response.content.size", LeafType.NUMBER, _truncate_to_int
    ),
    "media_type": FieldSpec("response.content.mimeType", LeafType.TEXT, media_type_of),
    "cookies_set": FieldSpec(
        "response.cookies[].name", LeafType.TEXT, _coalesce_empty_array
    ),
    **{
        phase: FieldSpec(f"timings.{phase}", LeafType.NUMBER, _truncate_to_int)
        for phase in PHASES
    },
}

# Run-level fields, with paths relative to `log`.
RUN_FIELDS = {
    "browser_name": FieldSpec("browser.name", LeafType.TEXT),
    "browser_version": FieldSpec("browser.version", LeafType.VARIANT, json_text),
    "page_ids": FieldSpec("pages[].id", LeafType.VARIANT, _variants_to_strings),
    "page_titles": FieldSpec("pages[].title", LeafType.TEXT, _coalesce_empty_array),
}


def parse_captures(testresults: DataFrame, *fields: str) -> DataFrame:
    """Add `requests`, `runtime_milliseconds`, `reject_reason` and any named `RUN_FIELDS`.

    `requests` is an array of structs in capture order: `entry_no` (from 1), `start_ms`,
    `duration_ms` and any named `REQUEST_FIELDS`. A value of the wrong JSON type reads as null.
    The runtime is the wall-clock span from the earliest start to the latest end, not a sum.

    A run is *sound* if it has no `reject_reason`. The reasons, in order of precedence:

    - `null_field`: the testcase, run time or capture is null;
    - `not_json`: the capture is not exactly one JSON value;
    - `bad_entries`: `log.entries` is there, but is not an array of objects;
    - `bad_start`, `bad_time`: some entry has no usable start, or no usable duration;
    - `overflow`: the runtime does not fit INT.
    """
    if unknown := set(fields) - REQUEST_FIELDS.keys() - RUN_FIELDS.keys():
        raise ValueError(f"Unknown capture fields: {sorted(unknown)}")
    configure(testresults.sparkSession)
    selected = {"start_ms", "duration_ms", *fields}
    request_fields = {
        name: field for name, field in REQUEST_FIELDS.items() if name in selected
    }
    run_fields = {name: field for name, field in RUN_FIELDS.items() if name in selected}
    leaf_types = {
        f"log.entries[].{field.path}": field.leaf for field in request_fields.values()
    }
    leaf_types |= {f"log.{field.path}": field.leaf for field in run_fields.values()}

    def read_request(entry: Column, index: Column) -> Column:
        values = (
            field.read(entry).alias(name) for name, field in request_fields.items()
        )
        return struct((index + 1).alias("entry_no"), *values)

    def read_capture(document: Column) -> Column:
        log = document["value"]["log"]
        return struct(
            _structural_reject_reason(document).alias("fault"),
            coalesce(transform(log["entries"], read_request), array()).alias(
                "requests"
            ),
            *(field.read(log).alias(name) for name, field in run_fields.items()),
        )

    requests = col("_capture.requests")
    span_ms = request_span_ms(requests)
    reject_reason = coalesce(
        "_capture.fault",
        when(exists(requests["start_ms"], isnull), "bad_start")
        .when(exists(requests["duration_ms"], isnull), "bad_time")
        .when(span_ms > MAX_RUNTIME, "overflow"),
    )
    return (
        with_column_no_pushdown(
            testresults,
            "_capture",
            bind_once(parse_json_column("har", leaf_types), read_capture),
        )
        .withColumns(
            {
                "requests": requests,
                "runtime_milliseconds": coalesce(span_ms, lit(NO_RUNTIME)).try_cast(
                    "int"
                ),
                "reject_reason": reject_reason,
                **{name: col("_capture")[name] for name in run_fields},
            }
        )
        .drop("_capture")
    )


def get_valid_runs(testresults: DataFrame, *fields: str) -> DataFrame:
    """Return one row per valid run, parsed by `parse_captures`, without the raw HAR column."""
    parsed = parse_captures(testresults.select(*RUN_COLUMNS, "har"), *fields)
    return parsed.filter(isnull("reject_reason")).drop("har", "reject_reason")


def flatten(runs: DataFrame, requests: ColumnOrName = "requests") -> DataFrame:
    """Explode the given request array into one row per element, keeping the other run columns."""
    run_columns = [column for column in runs.columns if column != "requests"]
    return runs.select(*run_columns, inline(requests))


def explode_requests(testresults: DataFrame, *fields: str) -> DataFrame:
    """Return one row per request of every valid run."""
    return flatten(get_valid_runs(testresults, *fields))


def get_attributed_requests(testresults: DataFrame, *fields: str) -> DataFrame:
    """Return requests with a non-null `host`, adding `domain`, `own_domain`, `is_third_party`."""
    runs = get_valid_runs(testresults, "host", *fields)
    return (
        flatten(runs.withColumn("own_domain", first_party_domain(col("requests"))))
        .filter(isnotnull("host"))
        .withColumn("domain", domain_of("host"))
        .withColumn("is_third_party", col("domain") != col("own_domain"))
    )


def end_of(request: Column) -> Column:
    """Return the request's end time in epoch milliseconds."""
    return request["start_ms"] + request["duration_ms"]


def request_span_ms(requests: Column) -> Column:
    """Return milliseconds from the earliest start to the latest end, or null for no requests."""
    return array_max(transform(requests, end_of)) - array_min(requests["start_ms"])


def first_party_domain(requests: Column) -> Column:
    """Return the run's first-party domain, taken from its first request with a non-null host."""
    return domain_of(get(array_compact(requests["host"]), 0))


def request_domains(requests: Column) -> Column:
    """Return the domain of every request with a non-null host."""
    return transform(array_compact(requests["host"]), domain_of)


def third_party_count(requests: Column) -> Column:
    """Count requests to domains other than the run's first-party domain."""
    return zeroifnull(
        array_size(
            array_remove(request_domains(requests), first_party_domain(requests))
        )
    )


def _structural_reject_reason(document: Column) -> Column:
    """Return the reject reason from checks that do not depend on the entries' field values."""
    entries = document["value"]["log"]["entries"]
    # Non-array and missing `entries` both parse as null. The raw JSON is checked only in that case.
    has_entries = has_json_path("har", "log.entries")
    return (
        when(
            isnull("testcase_id") | isnull("datetime_run") | isnull("har"), "null_field"
        )
        .when(~document["is_json"], "not_json")
        .when(coalesce(exists(entries, isnull), has_entries), "bad_entries")
    )

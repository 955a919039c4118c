"""JSON serialization of statistics for client responses and exports."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    format_string,
    from_json,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from harvane.functions.columns import strip_bytes
from harvane.functions.json_values import to_json_object
from harvane.functions.times import HOUR, format_utc, period_index
from harvane.plans.serving.latest import INVALID_BOUND_MESSAGE
from harvane.plans.serving.lookups import (
    BUCKET_KEY,
    execute_lookup_plan,
    find_invalid_lookups,
    plan_lookups,
)
from harvane.schemas import RUN_TIME
from harvane.sources.table import Table

_ARRAY_MEMBER = ',"statistics":'


def result_fields() -> dict[str, Column]:
    """Return the response fields for a statistics row, in serialization order."""
    return {
        "testresultId": col("testresult_id"),
        "testresultDatetimeRun": format_utc(RUN_TIME),
        "runtimeMilliseconds": zeroifnull("runtime_milliseconds"),
        "numberOf200": zeroifnull("number_of_200"),
        "numberOf400": zeroifnull("number_of_400"),
        "numberOf500": zeroifnull("number_of_500"),
    }


def to_result_rows(statistics: DataFrame) -> DataFrame:
    """Project statistics rows to the response schema."""
    return statistics.select(
        *(column.alias(name) for name, column in result_fields().items())
    )


def result_json() -> Column:
    """Serialize a statistics row as a compact JSON object."""
    return to_json_object(**result_fields())


def build_response_chunks(lookups: DataFrame, statistics: DataFrame) -> DataFrame:
    """Build each lookup's HTTP status and body, as chunks to concatenate in `chunk_no` order.

    A valid lookup yields `[`, one chunk per row and `]`; an invalid one yields an error message.
    A full body is never held in memory, and each row is serialized once regardless of how many
    lookups return it.
    """
    plan = plan_lookups(lookups, statistics)
    json_plan = plan._replace(
        rows=plan.rows.select(*BUCKET_KEY, "rank", result_json().alias("json"))
    )
    separator = when(col("row_no") < col("total"), ",").otherwise("")
    row_chunks = _explode_chunks(
        execute_lookup_plan(json_plan),
        HTTPStatus.OK,
        (col("row_no"), concat("json", separator)),
    )
    bracket_chunks = _explode_chunks(
        plan.reads.filter(col("bucket_no") == 1),
        HTTPStatus.OK,
        (lit(0), lit("[")),
        (col("total") + 1, lit("]")),
    )
    error_body = to_json_object(
        message=format_string(INVALID_BOUND_MESSAGE, "min_datetime_run")
    )
    error_chunks = _explode_chunks(
        find_invalid_lookups(lookups), HTTPStatus.BAD_REQUEST, (lit(0), error_body)
    )
    return row_chunks.unionByName(bracket_chunks).unionByName(error_chunks)


def build_daily_arrays(statistics: DataFrame) -> DataFrame:
    """Build one JSON array per testcase and day, newest first, as `row_count` and `body`.

    Rows are sorted and pre-aggregated by hour, so the final aggregation only merges a few strings
    per key. Each array is still a single value that must fit in memory; `build_response_chunks` has
    no such limit.
    """

    def concat_newest_first(sort_column: str) -> Column:
        fragments = sort_array(collect_list(struct(sort_column, "json")), asc=False)
        return array_join(fragments["json"], ",")

    return (
        statistics.withColumn("json", result_json())
        .groupBy(*BUCKET_KEY, period_index(RUN_TIME, HOUR).alias("hour"))
        .agg(count("*").alias("row_count"), concat_newest_first(RUN_TIME).alias("json"))
        .groupBy(*BUCKET_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            concat(lit("["), concat_newest_first("hour"), lit("]")).alias("body"),
        )
    )


def publish_daily_arrays(daily_arrays: DataFrame, path: str) -> Table:
    """Overwrite the export at `path` with text files partitioned by day.

    Each line is `{"testcaseId":...,"rowCount":...,"statistics":[...]}`.
    """
    header = to_json_object(testcaseId=col("testcase_id"), rowCount=col("row_count"))
    line = concat(strip_bytes(header, trailing=1), lit(_ARRAY_MEMBER), "body", lit("}"))
    lines = daily_arrays.select(line.alias("value"), "day_bucket")
    table = Table(
        daily_arrays.sparkSession, path, lines.schema, "day_bucket", ["value"], "text"
    )
    table.replace(lines)
    return table


def read_daily_arrays(export_table: Table) -> DataFrame:
    """Read a published export, preserving each JSON array exactly as written."""
    prefix = substring_index("value", _ARRAY_MEMBER, 1)
    header = from_json(concat(prefix, lit("}")), "testcaseId STRING, rowCount BIGINT")
    return export_table.read().select(
        header["testcaseId"].alias("testcase_id"),
        "day_bucket",
        header["rowCount"].alias("row_count"),
        strip_bytes("value", octet_length(prefix) + len(_ARRAY_MEMBER), 1).alias(
            "body"
        ),
    )


def _explode_chunks(
    lookups: DataFrame, status: HTTPStatus, *chunks: tuple[Column, Column]
) -> DataFrame:
    """Explode each row of `lookups` into one row per `(chunk_no, text)` pair."""
    chunk_structs = (
        struct(chunk_no.cast("long").alias("chunk_no"), text.alias("chunk"))
        for chunk_no, text in chunks
    )
    return lookups.select("lookup_id", inline(array(*chunk_structs))).select(
        "lookup_id", "chunk_no", lit(status.value).alias("http_status"), "chunk"
    )

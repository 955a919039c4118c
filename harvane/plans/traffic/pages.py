"""Page-level metrics: page weight, load times and step funnels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lead,
    lit,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from harvane.functions.columns import array_sum, make_struct
from harvane.functions.http import is_error
from harvane.operators.keyed import with_column_no_pushdown
from harvane.plans.analysis.captures import get_valid_runs

# LIKE patterns on the media type. The first match sets the content type; the default is "other".
CONTENT_TYPE_PATTERNS = {
    "html": "text/html",
    "css": "text/css",
    "script": "%javascript%",
    "image": "image/%",
    "video": "video/%",
}


def sum_bytes_by_content_type(testresults: DataFrame) -> DataFrame:
    """Sum the bytes downloaded by each valid run, by content type."""

    def classify_request(request: Column) -> Column:
        matches = (
            when(request["media_type"].like(pattern), content_type)
            for content_type, pattern in CONTENT_TYPE_PATTERNS.items()
        )
        content_type = coalesce(*matches, lit("other"))
        return make_struct(kind=content_type, bytes=request["body_bytes"])

    def sum_bytes(content_type: str) -> Column:
        return array_sum(
            "downloads",
            lambda download: when(download["kind"] == content_type, download["bytes"]),
        )

    runs = get_valid_runs(testresults, "media_type", "body_bytes")
    return with_column_no_pushdown(
        runs, "downloads", transform("requests", classify_request)
    ).select(
        "testresult_id",
        "testcase_id",
        size("downloads").alias("requests"),
        *(
            sum_bytes(content_type).alias(f"{content_type}_bytes")
            for content_type in (*CONTENT_TYPE_PATTERNS, "other")
        ),
        array_sum("downloads", lambda download: download["bytes"]).alias("total_bytes"),
    )


def compute_load_times(testresults: DataFrame) -> DataFrame:
    """Compute load time, size and error count per run and page, numbering pages in load order.

    Requests are grouped into pages by `pageref`, and `load_ms` is their wall-clock span. The title
    comes from the first entry with a matching id in the capture's page list.
    """
    pages = (
        get_valid_runs(
            testresults, "pageref", "status", "body_bytes", "page_ids", "page_titles"
        )
        .select("testresult_id", inline(transform("requests", _with_title)))
        .filter(isnotnull("pageref"))
        .groupBy("testresult_id", "pageref", "title")
        .agg(
            F.min("start_ms").alias("first_start"),
            F.max(col("start_ms") + col("duration_ms")).alias("last_end"),
            count("*").cast("int").alias("requests"),
            count_if(is_error("status")).cast("int").alias("error_requests"),
            F.sum("body_bytes").alias("body_bytes"),
        )
    )
    load_order_window = Window.partitionBy("testresult_id").orderBy(
        "first_start", "pageref"
    )
    return pages.select(
        "testresult_id",
        "pageref",
        row_number().over(load_order_window).alias("step_no"),
        "title",
        (col("last_end") - col("first_start")).alias("load_ms"),
        "requests",
        "error_requests",
        "body_bytes",
    )


def step_funnel(testresults: DataFrame) -> DataFrame:
    """Count, per testcase and page number, the runs that reached that step and that ended there.

    A run's depth is the length of its capture's page list. The denominator of `reach_share` is all
    of the testcase's valid runs, including those with no pages.
    """
    testcase_window = Window.partitionBy("testcase_id")
    depth_desc_window = testcase_window.orderBy(desc("depth"))
    return (
        get_valid_runs(testresults, "page_ids")
        .groupBy("testcase_id", size("page_ids").alias("depth"))
        .count()
        .withColumns(
            {
                "runs_reaching": F.sum("count").over(depth_desc_window),
                "shallower": lead("depth", default=0).over(depth_desc_window),
                "all_runs": F.sum("count").over(testcase_window),
            }
        )
        .filter(col("depth") > 0)
        .withColumn("step_no", explode(sequence(col("shallower") + 1, "depth")))
        .select(
            "testcase_id",
            "step_no",
            "runs_reaching",
            when(col("step_no") == col("depth"), col("count"))
            .otherwise(0)
            .alias("runs_ending"),
            (col("runs_reaching") / col("all_runs")).alias("reach_share"),
        )
    )


def _with_title(request: Column) -> Column:
    page_no = array_position("page_ids", request["pageref"]).cast("int")
    return request.withField("title", get("page_titles", page_no - 1))

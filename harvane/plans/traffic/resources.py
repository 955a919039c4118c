"""Resource-level analysis: errors, latency, wasted bytes, mixed content, frequency and changes."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    isnotnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from harvane.functions.columns import bind_once
from harvane.functions.http import (
    endpoint_of,
    host_of,
    in_status_class,
    is_error,
    is_secure,
    resource_of,
)
from harvane.operators.keyed import top_n_by_key, with_column_no_pushdown
from harvane.operators.timeline import Timeline, with_previous
from harvane.plans.analysis.captures import (
    RUN_COLUMNS,
    explode_requests,
    flatten,
    get_valid_runs,
)
from harvane.schemas import RUNTIME
from harvane.sources.scratch import materialize

COMPRESSIBLE_MEDIA_TYPES = r"\Atext/|javascript|json|xml"


def find_broken_resources(testresults: DataFrame) -> DataFrame:
    """Find each testcase's resources with 4xx or 5xx responses and flag those that still fail.

    A resource is a URL without its query and fragment. It is `still_broken` if the testcase's most
    recent request for it was also an error.
    """
    error_time = when(is_error("status"), col("datetime_run"))
    last_status = max_by("status", struct("datetime_run", "testresult_id", "entry_no"))
    return (
        _resource_requests(testresults, "status")
        .groupBy("testcase_id", "resource")
        .agg(
            count("*").alias("requests"),
            count(error_time).alias("error_requests"),
            F.min(error_time).alias("first_error_run"),
            F.max(error_time).alias("last_error_run"),
            last_status.alias("last_status"),
        )
        .filter(col("error_requests") > 0)
        .withColumn("still_broken", is_error("last_status").eqNullSafe(True))
    )


def slowest_endpoints(testresults: DataFrame, n: int = 5) -> DataFrame:
    """Return each testcase's top `n` endpoints by total request duration.

    URLs that differ only in scheme, port, query or numeric path segments normalize to one endpoint.
    """
    endpoint_totals = (
        explode_requests(testresults, "url")
        .filter(col("duration_ms") >= 0)
        .groupBy("testcase_id", endpoint_of("url").alias("endpoint"))
        .agg(
            count("*").alias("requests"),
            F.sum("duration_ms").alias("total_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
        .filter(isnotnull("endpoint"))
    )
    ranked = top_n_by_key(
        endpoint_totals, ["testcase_id"], [desc("total_ms"), "endpoint"], n, "rank_no"
    )
    return ranked.select(
        "testcase_id", "rank_no", "endpoint", "requests", "total_ms", "max_ms"
    )


def repeated_downloads(testresults: DataFrame) -> DataFrame:
    """Find URLs a testcase downloads more than once per run, and the bytes caching would save.

    Duplicates are detected within each run's request array, so only the duplicates are shuffled.
    """

    def to_download(request: Column) -> Column:
        fields = (
            request[name].alias(name) for name in ("url", "entry_no", "body_bytes")
        )
        return when(
            (request["method"] == "GET") & (request["status"] == 200), struct(*fields)
        )

    def find_duplicates(sorted_downloads: Column) -> Column:
        return F.filter(
            sorted_downloads,
            lambda download, index: download["url"]
            == get(sorted_downloads, index - 1)["url"],
        )

    downloads = sort_array(array_compact(transform("requests", to_download)))
    runs = get_valid_runs(testresults, "url", "method", "status", "body_bytes")
    return (
        flatten(runs, bind_once(downloads, find_duplicates))
        .filter(host_of("url").isNotNull())
        .groupBy("testcase_id", "url")
        .agg(
            count_distinct("testresult_id").alias("runs"),
            count("*").alias("repeats"),
            F.sum("body_bytes").alias("wasted_bytes"),
        )
    )


def find_uncompressed_resources(
    testresults: DataFrame, min_bytes: int = 1024
) -> DataFrame:
    """Find text resources of at least `min_bytes` that were served with no size reduction.

    A response is compressible if it has status 200, a non-empty body and a textual media type.
    `testcases` and `body_bytes` aggregate only the uncompressed responses.
    """
    is_uncompressed = col("body_bytes") >= col("content_size")
    return (
        _resource_requests(
            testresults, "status", "media_type", "content_size", "body_bytes"
        )
        .filter(
            (col("status") == 200) & col("media_type").rlike(COMPRESSIBLE_MEDIA_TYPES)
        )
        .filter((col("content_size") >= min_bytes) & (col("body_bytes") > 0))
        .groupBy("resource")
        .agg(
            count("*").alias("compressible_requests"),
            count_if(is_uncompressed).alias("uncompressed_requests"),
            count_distinct(when(is_uncompressed, col("testcase_id"))).alias(
                "testcases"
            ),
            F.sum(when(is_uncompressed, col("body_bytes"))).alias("body_bytes"),
        )
        .filter(col("uncompressed_requests") > 0)
    )


def mixed_content(testresults: DataFrame) -> DataFrame:
    """Find resources loaded over plain HTTP by a page whose document was served over HTTPS.

    A page's document is its first successful HTML response.
    """

    def is_document(request: Column) -> Column:
        is_html = in_status_class(request["status"], 200) & (
            request["media_type"] == "text/html"
        )
        return is_html & host_of(request["url"]).isNotNull()

    def filter_mixed_content(documents: Column) -> Column:
        def is_mixed_content(request: Column) -> Column:
            document_position = array_position(
                documents["pageref"], request["pageref"]
            ).cast("int")
            document = get(documents, document_position - 1)
            is_after_document = request["entry_no"] > document["entry_no"]
            return (
                ~is_secure(request["url"])
                & is_secure(document["url"])
                & is_after_document
            )

        return F.filter("requests", is_mixed_content)

    runs = get_valid_runs(testresults, "url", "pageref", "status", "media_type")
    return (
        flatten(
            runs, bind_once(F.filter("requests", is_document), filter_mixed_content)
        )
        .groupBy("testcase_id", resource_of("url").alias("resource"))
        .agg(
            count_distinct("testresult_id").alias("runs"),
            count("*").alias("requests"),
            F.max("datetime_run").alias("last_seen"),
        )
        .filter(isnotnull("resource"))
    )


def find_heavy_hitters(
    testresults: DataFrame, min_share: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Find resources that account for at least `min_share` of all requests.

    The counts are exact. Map-side partial aggregation makes this far cheaper than the second pass
    over the captures that a frequent-items sketch would need.
    """
    resource_counts = materialize(
        _resource_requests(testresults).groupBy("resource").count()
    )
    total_requests = resource_counts.agg(F.sum("count")).first()[0] or 0
    return resource_counts.filter(
        col("count") >= ceil(min_share * total_requests)
    ).select(
        "resource",
        col("count").alias("estimated_requests"),
        lit(total_requests).cast("long").alias("total_requests"),
    )


def diff_consecutive_runs(testresults: DataFrame) -> DataFrame:
    """Compare each run's resources and runtime with the previous run of the same testcase.

    A release shows up as resources both `added` and `removed` in the same run. Runs that loaded no
    resources are skipped.
    """
    distinct_resources = array_distinct(array_compact(col("requests.resource")))
    runs = (
        with_column_no_pushdown(
            get_valid_runs(testresults, "resource"), "resources", distinct_resources
        )
        .filter(size("resources") > 0)
        .select(*RUN_COLUMNS, RUNTIME, "resources")
    )
    timeline = Timeline(["testcase_id"], "datetime_run", ["testresult_id"])
    unchanged_count = size("resources") - size("new")
    return (
        with_previous(runs, timeline, ["testresult_id", RUNTIME, "resources"])
        .filter(isnotnull("previous"))
        .withColumn("new", array_except("resources", "previous.resources"))
        .select(
            "testresult_id",
            "testcase_id",
            col("previous.testresult_id").alias("previous_testresult_id"),
            size("new").alias("added"),
            (size("previous.resources") - unchanged_count).alias("removed"),
            unchanged_count.alias("kept"),
            array_min("new").alias("first_added"),
            (col(RUNTIME).cast("long") - col("previous")[RUNTIME]).alias(
                "runtime_change_ms"
            ),
        )
    )


def _resource_requests(testresults: DataFrame, *fields: str) -> DataFrame:
    return explode_requests(testresults, "resource", *fields).filter(
        isnotnull("resource")
    )

"""Traffic, latency, address and URL metrics for the hosts that monitored sites depend on."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lead,
    sort_array,
    xxhash64,
)

from harvane.functions.columns import null_if_negative
from harvane.functions.http import domain_of, host_of, in_status_class, resource_of
from harvane.functions.sketches import approx_distinct
from harvane.functions.times import day_bucket, utc_date
from harvane.operators.percentiles import exact_percentiles
from harvane.plans.analysis.captures import explode_requests
from harvane.sources.scratch import materialize


def compute_daily_performance(testresults: DataFrame) -> DataFrame:
    """Aggregate traffic, errors and exact latency percentiles per host and day.

    Requests are bucketed by the date of their run. Percentiles exclude negative durations.
    """
    group_keys = ["host", "day_bucket"]
    requests = materialize(
        explode_requests(testresults, "host", "status", "body_bytes")
        .filter(isnotnull("host"))
        .select(
            "host",
            day_bucket("datetime_run").alias("day_bucket"),
            "testcase_id",
            "status",
            "body_bytes",
            null_if_negative("duration_ms").alias("latency"),
        )
    )
    latency_percentiles = exact_percentiles(
        requests, group_keys, "latency", {"p50_ms": 50, "p95_ms": 95}
    )
    return (
        requests.groupBy(*group_keys)
        .agg(
            count("*").alias("requests"),
            count_distinct("testcase_id").alias("testcases"),
            count_if(in_status_class("status", 400)).alias("responses_4xx"),
            count_if(in_status_class("status", 500)).alias("responses_5xx"),
            F.sum("body_bytes").alias("body_bytes"),
        )
        .join(latency_percentiles, group_keys, "left")
    )


def extract_address_observations(testresults: DataFrame) -> DataFrame:
    """Return the requests that have both a host and the server address it resolved to."""
    requests = explode_requests(testresults, "url", "address").filter(
        col("address") != ""
    )
    return requests.withColumn("host", host_of("url")).filter(isnotnull("host"))


def build_address_history(testresults: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each host's address set; current rows have a null `valid_to`.

    A new version starts when the set differs from that of the previous observed day, even if it
    reverts to an earlier set. Days without observations do not close a version.
    """
    day_window = Window.partitionBy("host").orderBy("day")
    version_window = Window.partitionBy("host").orderBy("version")
    return (
        extract_address_observations(testresults)
        .select("host", utc_date("datetime_run").alias("day"), "address")
        .distinct()
        .groupBy("host", "day")
        .agg(sort_array(collect_list("address")).alias("addresses"))
        .withColumn(
            "moved", ~col("addresses").eqNullSafe(lag("addresses").over(day_window))
        )
        .withColumn("version", count_if("moved").over(day_window))
        .groupBy("host", "version", "addresses")
        .agg(
            F.min("day").alias("valid_from"), count("*").cast("int").alias("days_seen")
        )
        .select(
            "host",
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
            array_join("addresses", ",").alias("addresses"),
            "days_seen",
        )
    )


def estimate_distinct_urls(testresults: DataFrame) -> DataFrame:
    """Estimate distinct URL and resource counts per domain. A large gap indicates cache busting."""
    return (
        explode_requests(testresults, "host", "url")
        .filter(isnotnull("host"))
        .select(
            domain_of("host").alias("domain"),
            # Hash to keep rows narrow: with many domains, the sketch aggregation becomes sort-based.
            xxhash64("url").alias("url"),
            xxhash64(resource_of("url")).alias("resource"),
        )
        .groupBy("domain")
        .agg(
            count("*").alias("requests"),
            approx_distinct("url").alias("distinct_urls"),
            approx_distinct("resource").alias("distinct_resources"),
        )
    )

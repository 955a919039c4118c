"""Third-party domain analyses: traffic share, outages, failure risk, cookies and co-occurrence."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    row_number,
    size,
    timestamp_seconds,
    transform,
    try_divide,
    when,
)

from harvane.functions.columns import at_least_zero, make_struct, sum_or_zero
from harvane.functions.http import is_server_failure
from harvane.functions.times import HOUR, period_index
from harvane.operators.itemsets import find_frequent_itemsets
from harvane.operators.keyed import join_aggregates
from harvane.plans.analysis.captures import get_attributed_requests, get_valid_runs
from harvane.plans.reliability.outcomes import get_latest_outcomes
from harvane.sources.scratch import materialize


def compute_third_party_share(testresults: DataFrame) -> DataFrame:
    """Aggregate requests, bytes and duration per testcase and third-party domain.

    A domain is third-party if it differs from the first domain the run visited. The denominator of
    `request_share` is all of the testcase's requests with a non-null host.
    """
    domain_stats = materialize(
        get_attributed_requests(testresults, "body_bytes")
        .groupBy("testcase_id", "domain", "is_third_party")
        .agg(
            count_distinct("testresult_id").alias("runs"),
            count("*").alias("requests"),
            F.sum("body_bytes").alias("body_bytes"),
            F.sum(at_least_zero("duration_ms")).alias("total_ms"),
        )
    )
    totals = domain_stats.groupBy("testcase_id").agg(
        F.sum("requests").alias("all_requests")
    )
    return (
        join_aggregates(domain_stats.filter("is_third_party"), totals, ["testcase_id"])
        .withColumn("request_share", col("requests") / col("all_requests"))
        .drop("is_third_party", "all_requests")
    )


def detect_outages(testresults: DataFrame) -> DataFrame:
    """Find consecutive hours in which at least half the requests to a third-party host failed.

    A request failed if it got a 5xx or no response. Requests are bucketed by the hour in which
    their run started. An hour without requests ends an outage.
    """
    affected_testcase = when(is_server_failure("status"), col("testcase_id"))
    hourly_counts = materialize(
        get_attributed_requests(testresults, "status")
        .filter("is_third_party")
        .withColumns(
            {
                "hour": period_index("datetime_run", HOUR),
                "hit_testcase": affected_testcase,
            }
        )
        .groupBy("host", "hour", "hit_testcase")
        .count()
    )
    total_requests = F.sum("count")
    failed_requests = sum_or_zero(when(isnotnull("hit_testcase"), col("count")))
    # Gaps and islands: hour minus row number is constant across a host's consecutive down hours.
    outage_no = col("hour") - row_number().over(
        Window.partitionBy("host").orderBy("hour")
    )
    down_hours = (
        hourly_counts.groupBy("host", "hour")
        .agg((2 * failed_requests >= total_requests).alias("is_down"))
        .filter("is_down")
        .withColumn("outage_no", outage_no)
    )
    return (
        hourly_counts.join(down_hours, ["host", "hour"])
        .groupBy("host", "outage_no")
        .agg(
            timestamp_seconds(F.min("hour") * HOUR).alias("started_at"),
            timestamp_seconds((F.max("hour") + 1) * HOUR).alias("ended_at"),
            total_requests.alias("requests"),
            failed_requests.alias("bad_requests"),
            count_distinct("hit_testcase").alias("affected_testcases"),
        )
        .drop("outage_no")
    )


def compute_failure_risk(testresults: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare run failure rates with and without host errors, for each host that had an error.

    A run counts toward a host's `troubled_runs` if any of its requests to that host got a 5xx or
    no response, and toward `calm_runs` otherwise. `risk_difference` is the failure rate of the
    former minus that of the latter: near 1 for a critical dependency, near 0 for an optional one.
    """
    failed_requests = F.filter(
        "requests", lambda request: is_server_failure(request["status"])
    )
    runs = (
        get_valid_runs(testresults, "host", "status")
        .withColumn("troubled_hosts", array_distinct(failed_requests["host"]))
        .withColumn("calm_hosts", array_except("requests.host", "troubled_hosts"))
        .select("testresult_id", "troubled_hosts", "calm_hosts")
    )
    has_host_error = col("is_troubled")
    run_failed = col("failed")
    host_flags = concat(
        _pair_with_flag("troubled_hosts", True), _pair_with_flag("calm_hosts", False)
    )
    return (
        runs.join(
            get_latest_outcomes(reports).select("testresult_id", "failed"),
            "testresult_id",
        )
        .select("failed", inline(host_flags).alias("host", "is_troubled"))
        .filter(isnotnull("host"))
        .groupBy("host")
        .agg(
            count_if(has_host_error).alias("troubled_runs"),
            count_if(has_host_error & run_failed).alias("troubled_failed"),
            count_if(~has_host_error).alias("calm_runs"),
            count_if(~has_host_error & run_failed).alias("calm_failed"),
        )
        .filter(col("troubled_runs") > 0)
        .withColumn(
            "risk_difference",
            try_divide("troubled_failed", "troubled_runs")
            - try_divide("calm_failed", "calm_runs"),
        )
    )


def cookie_inventory(testresults: DataFrame) -> DataFrame:
    """Summarise the cookies each domain sets and receives, with the number of embedding sites.

    Cookie values are never read.
    """
    cookie_events = concat(
        _pair_with_flag("cookies_set", True), _pair_with_flag("cookies_sent", False)
    )
    embedding_site = when(col("is_third_party"), col("own_domain"))
    return (
        get_attributed_requests(testresults, "cookies_set", "cookies_sent")
        .select("*", inline(cookie_events).alias("cookie_name", "is_set"))
        .filter(isnotnull("cookie_name"))
        .groupBy("domain", "cookie_name")
        .agg(
            count_if("is_set").alias("times_set"),
            count_if(~col("is_set")).alias("times_sent"),
            count_distinct("testcase_id").alias("testcases"),
            count_distinct(embedding_site).alias("embedding_sites"),
        )
    )


def find_frequent_bundles(
    testresults: DataFrame,
    max_size: int = 3,
    min_testcases: int = 3,
    min_support: Fraction = Fraction(5, 100),
) -> DataFrame:
    """Find frequent itemsets (bundles) of third-party domains across testcases.

    A bundle must be used by at least `min_testcases`, and by at least `min_support` of the
    testcases that use any third party. A `lift` above 1 means that its domains co-occur more often
    than expected by chance.
    """
    third_party_requests = get_attributed_requests(testresults).filter("is_third_party")
    testcase_domains = third_party_requests.select(
        col("testcase_id").alias("owner"), col("domain").alias("item")
    )
    return (
        find_frequent_itemsets(testcase_domains, max_size, min_testcases, min_support)
        .filter(size("items") > 1)
        .select(
            array_join("items", ",").alias("bundle"),
            size("items").alias("bundle_size"),
            col("owners").alias("testcases"),
            "support",
            "lift",
        )
    )


def _pair_with_flag(values: str, flag: bool) -> Column:
    """Pair every element of an array with the same flag."""
    return transform(values, lambda x: make_struct(value=x, flag=lit(flag)))

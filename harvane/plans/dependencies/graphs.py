"""Graph analyses of captures: shared hosting, redirects, embedding and shared resources."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    stack,
    when,
)

from harvane.functions.http import domain_of, host_of, in_status_class
from harvane.operators.graph import connected_components, page_rank, shortest_hops
from harvane.operators.keyed import join_aggregates
from harvane.operators.similarity import find_similar_sets
from harvane.plans.analysis.captures import explode_requests, get_attributed_requests
from harvane.plans.traffic.hosts import extract_address_observations
from harvane.sources.scratch import materialize


def hosting_groups(testresults: DataFrame) -> DataFrame:
    """Group hosts into connected components by shared server address.

    Each host is linked only to the minimum host of its address, which avoids all-pairs edges.
    """
    observations = materialize(
        extract_address_observations(testresults)
        .select("host", "address", "testcase_id")
        .distinct()
    )
    min_hosts = observations.groupBy("address").agg(F.min("host").alias("dst"))
    edges = join_aggregates(observations, min_hosts, ["address"]).withColumnRenamed(
        "host", "src"
    )
    components = connected_components(edges).withColumnRenamed("node", "host")
    host_components = materialize(
        join_aggregates(observations, components, ["host"], "left").select(
            "host", "testcase_id", coalesce("component", "host").alias("component")
        )
    )
    group_stats = host_components.groupBy("component").agg(
        F.min("host").alias("group_host"),
        count_distinct("host").alias("group_hosts"),
        count_distinct("testcase_id").alias("group_testcases"),
    )
    hosts = host_components.select("host", "component").distinct()
    return join_aggregates(hosts, group_stats, ["component"]).drop("component")


def domain_rank(testresults: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of domains over site-to-third-party and redirect edges."""
    edge_pairs = stack(lit(2), "own_domain", "domain", "domain", _redirect_domain())
    edges = (
        get_attributed_requests(testresults, "status", "redirect_url")
        .select(edge_pairs.alias("src", "dst"))
        .filter(col("src") != col("dst"))
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "domain")


def redirect_reach(testresults: DataFrame) -> DataFrame:
    """Return the domains reachable from each domain via redirects, with the minimum hop count."""
    redirects = (
        explode_requests(testresults, "url", "status", "redirect_url")
        .filter(in_status_class("status", 300))
        .select(domain_of(host_of("url")).alias("src"), _redirect_domain().alias("dst"))
    )
    return shortest_hops(redirects).toDF("source_domain", "target_domain", "hops")


def similar_testcases(
    testresults: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Find pairs of testcases that load nearly the same resources, by Jaccard similarity."""
    testcase_resources = (
        explode_requests(testresults, "resource")
        .filter(isnotnull("resource"))
        .select(col("testcase_id").alias("owner"), col("resource").alias("item"))
    )
    return find_similar_sets(testcase_resources, threshold).toDF(
        "testcase_a", "testcase_b", "shared_resources", "similarity"
    )


def _redirect_domain() -> Column:
    return when(in_status_class("status", 300), domain_of(host_of("redirect_url")))

"""Peer groups: clusters of testcases with similar page composition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, log1p, size, stddev_pop, struct

from harvane.functions.columns import array_sum
from harvane.operators.clustering import with_cluster
from harvane.plans.analysis.captures import get_valid_runs, third_party_count
from harvane.sources.scratch import materialize


def cluster_testcases(testresults: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster testcases by their mean requests, bytes and third-party requests per run.

    The means span orders of magnitude, so they are log-transformed and standardised first.
    """
    requests = F.col("requests")
    features = {
        "avg_requests": size(requests),
        "avg_bytes": array_sum(requests, lambda request: request["body_bytes"]),
        "avg_third_party_requests": third_party_count(requests),
    }
    profiles = materialize(
        get_valid_runs(testresults, "host", "body_bytes")
        .filter(size(requests) > 0)
        .groupBy("testcase_id")
        .agg(
            *(
                (F.sum(value) / count("*")).alias(name)
                for name, value in features.items()
            )
        )
    )
    log_features = [log1p(name) for name in features]
    moments = profiles.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = {
        f"standard_{name}": (col - mean) / stddev if stddev else lit(0.0)
        for name, col, (mean, stddev) in zip(features, log_features, moments)
    }
    scaled_df = profiles.withColumns(scaled_features)
    return with_cluster(
        scaled_df, list(scaled_features), num_clusters, "peer_group"
    ).drop(*scaled_features)

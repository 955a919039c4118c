"""Failure classification from run statistics alone, since the import drops exit codes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    struct,
)

from harvane.functions.times import as_utc
from harvane.operators.keyed import join_aggregates
from harvane.operators.percentiles import exact_median
from harvane.operators.regression import fit_binned_logistic_regression
from harvane.plans.reliability.outcomes import get_latest_outcomes
from harvane.schemas import METRICS, RUN_TIME, RUNTIME, STATISTICS_KEY
from harvane.sources.scratch import materialize

# Bin edges per feature. Each feature compares a run with its testcase's median.
FEATURE_BIN_EDGES = {
    "runtime_ratio": (0.1, 0.3, 0.5, 0.7, 1.5, 2.5, 5.0),
    "success_ratio": (0.25, 0.5, 0.7, 0.85, 0.95, 1.05),
    "extra_4xx": (0, 1),
    "extra_5xx": (1, 2, 4),
}


def classify_failures(
    statistics: DataFrame, reports: DataFrame, split_at: datetime
) -> DataFrame:
    """Train on labelled runs before `split_at` and predict a failure probability for later runs.

    Failed runs tend to stop early, hang, or get more errors than the baseline, which varies by
    site. `failed` is the true label where known; it is not used for prediction.
    """
    labels = get_latest_outcomes(reports).select("testresult_id", "failed")
    features = materialize(
        join_aggregates(
            _with_features(statistics), labels, ["testresult_id"], "left"
        ).select(*STATISTICS_KEY, "testresult_id", "failed", *FEATURE_BIN_EDGES)
    )
    is_train = col(RUN_TIME) < lit(as_utc(split_at))
    # Run ids are sometimes reused, and a shared id would leak a test label into the training set.
    test_ids = features.filter(~is_train).select("testresult_id").distinct()
    train_df = join_aggregates(
        features.filter(is_train), test_ids, ["testresult_id"], "anti"
    )
    probability = fit_binned_logistic_regression(train_df, FEATURE_BIN_EDGES, "failed")
    return features.filter(~is_train).select(
        *STATISTICS_KEY, "failed", probability.alias("failure_probability")
    )


def _with_features(statistics: DataFrame) -> DataFrame:
    metric_values = statistics.unpivot("testcase_id", list(METRICS), "metric", "value")
    medians = (
        exact_median(metric_values, ["testcase_id", "metric"], "value", "median")
        .groupBy("testcase_id")
        .agg(map_from_entries(collect_list(struct("metric", "median"))).alias("usual"))
    )
    baseline = col("usual")
    return join_aggregates(statistics, medians, ["testcase_id"], "left").withColumns(
        {
            "runtime_ratio": col(RUNTIME) / greatest(baseline[RUNTIME], lit(1)),
            "success_ratio": (col("number_of_200") + 0.5)
            / (baseline["number_of_200"] + 0.5),
            "extra_4xx": col("number_of_400").cast("long") - baseline["number_of_400"],
            "extra_5xx": col("number_of_500").cast("long") - baseline["number_of_500"],
        }
    )

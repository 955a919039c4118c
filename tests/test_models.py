"""Evaluate the models on holdout data, against NumPy, or on injected patterns."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from harvane.catalog import QUERIES
from harvane.plans.models import anomalies, failures, peers, runtimes
from harvane.schemas import RUN_TIME, RUNTIME
from harvane.sources.dataset import read_input
from tests.builders import entry, make_df, har, make_run, utc
from tests.comparison import assert_same_result, collect_sorted_rows, run_reference_sql


def as_pandas(df):
    return df.toArrow().to_pandas()


def test_cost_model_matches_numpy(spark, data_dir):
    runs_pdf = run_reference_sql(data_dir, "run_features").to_pandas()
    design_matrix = runs_pdf.drop(columns=["testcase_id", "runtime"])
    expected = dict(
        zip(
            design_matrix,
            np.linalg.lstsq(design_matrix.astype(float), runs_pdf.runtime)[0],
        )
    )
    rows = QUERIES["runtime_cost_model"](spark, data_dir).collect()
    assert {row.term: row.coefficient for row in rows} == pytest.approx(expected)
    assert {row.fitted_runs for row in rows} == {len(runs_pdf)}


def test_cost_model_without_runs_has_no_coefficients(spark, empty_dir):
    rows = QUERIES["runtime_cost_model"](spark, empty_dir).collect()
    assert [row[1:] for row in rows] == [(None, 0)] * 6


def test_forecast_halves_error_of_median_baseline(spark, sample_dir):
    forecast_pdf = as_pandas(QUERIES["runtime_forecast"](spark, sample_dir))
    errors = (
        forecast_pdf[["forecast_ms", "baseline_ms"]]
        .sub(forecast_pdf[RUNTIME], axis=0)
        .abs()
        .median()
    )
    assert errors.forecast_ms < 0.5 * errors.baseline_ms


def test_forecast_covers_holdout_rows_without_target_leakage(spark, awkward_dir):
    split_at = utc("2024-03-18")
    stored_df = read_input(spark, awkward_dir, "stored_statistics")
    forecast_df = runtimes.forecast_runtimes(stored_df, split_at)
    assert_same_result(
        forecast_df.drop("forecast_ms"),
        run_reference_sql(awkward_dir, "forecast_baselines"),
    )
    assert as_pandas(forecast_df).forecast_ms.between(0, 2**33).all()

    is_holdout = (col(RUN_TIME) >= lit(split_at)) & (col(RUNTIME) >= 0)
    masked_df = stored_df.withColumn(
        RUNTIME, when(is_holdout, 5).otherwise(col(RUNTIME))
    )
    masked_forecast_df = runtimes.forecast_runtimes(masked_df.repartition(5), split_at)
    assert collect_sorted_rows(masked_forecast_df.drop(RUNTIME)) == collect_sorted_rows(
        forecast_df.drop(RUNTIME)
    )


def test_classifier_holdout_auc_exceeds_threshold(spark, sample_dir):
    predictions_pdf = as_pandas(
        QUERIES["failure_classifier"](spark, sample_dir).dropna()
    )
    ranks = predictions_pdf.failure_probability.rank()
    num_failed = predictions_pdf.failed.sum()
    auc = (ranks[predictions_pdf.failed].mean() - (num_failed + 1) / 2) / (
        len(predictions_pdf) - num_failed
    )
    assert auc > 0.8


def test_classifier_scores_all_holdout_rows_without_label_leakage(spark, data_dir):
    split_at = utc("2024-03-11")
    stored_df = read_input(spark, data_dir, "stored_statistics")
    reports_df = read_input(spark, data_dir, "run_reports")
    predictions_df = failures.classify_failures(stored_df, reports_df, split_at)
    is_training = col(RUN_TIME) < lit(split_at)
    scored_df = predictions_df.where("failure_probability BETWEEN 0 AND 1")
    assert scored_df.count() == stored_df.where(~is_training).count()

    training_reports_df = reports_df.join(
        stored_df.where(~is_training), "testresult_id", "anti"
    )
    masked_predictions_df = failures.classify_failures(
        stored_df.repartition(5), training_reports_df, split_at
    )
    assert collect_sorted_rows(
        masked_predictions_df.drop("failed")
    ) == collect_sorted_rows(predictions_df.drop("failed"))


def test_peer_groups_are_compact_converged_and_deterministic(spark, data_dir):
    groups_df = QUERIES["testcase_peer_groups"](spark, data_dir)
    assert_same_result(
        groups_df.drop("peer_group"), run_reference_sql(data_dir, "testcase_profiles")
    )
    repartitioned_df = read_input(spark, data_dir, "testresults").repartition(7)
    assert collect_sorted_rows(
        peers.cluster_testcases(repartitioned_df)
    ) == collect_sorted_rows(groups_df)

    groups_pdf = as_pandas(groups_df)
    log_features = np.log1p(groups_pdf.filter(like="avg_").to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[groups_pdf.peer_group == group].mean(axis=0) for group in (1, 2, 3, 4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == groups_pdf.peer_group).all()
    assert squared_distances.min(axis=1).sum() < 0.35 * (points**2).sum()


def test_injected_anomalies_score_highest_on_expected_aspect(spark):
    def make_capture(offset, hosts=("shop", "cdn", "pay", "tag"), time=100, size=5000):
        return har(
            *(
                entry(
                    10 * i,
                    time + offset,
                    url=f"https://{host}.example/{offset}",
                    bodySize=size + offset,
                )
                for i, host in enumerate(hosts)
            )
        )

    anomalous_captures = {
        "order": make_capture(0, hosts=("shop", "tag", "pay", "cdn")),
        "sizes": make_capture(0, size=900_000),
        "timing": make_capture(0, time=9000),
        "hosts": make_capture(
            0, hosts=("shop", "cdn", "pay", "tag", "x", "y", "z", "w")
        ),
        "nothing": har(),
    }
    runs = [make_run(f"usual {i}", make_capture(i)) for i in range(30)]
    runs += [make_run(name, capture) for name, capture in anomalous_captures.items()]
    runs += [make_run("alone", testcase="other"), make_run("unsound", "{")]
    scores_pdf = as_pandas(
        anomalies.compute_anomaly_scores(make_df(spark, "testresults", runs))
    )
    scores_pdf = scores_pdf.set_index("testresult_id")

    assert set(
        scores_pdf.nlargest(len(anomalous_captures), "anomaly_score").index
    ) == set(anomalous_captures)
    for aspect in ("order", "sizes", "timing"):
        assert scores_pdf.main_aspect[aspect] == aspect
    assert set(scores_pdf.nlargest(2, "hosts_score").index) == {"hosts", "nothing"}
    assert (scores_pdf.baseline_runs["alone"], scores_pdf.anomaly_score["alone"]) == (
        0,
        0,
    )


def test_every_valid_run_is_scored_once(spark, data_dir):
    scores_pdf = as_pandas(QUERIES["capture_anomaly_scores"](spark, data_dir))
    valid_ids = run_reference_sql(data_dir, "valid_testresults")[
        "testresult_id"
    ].to_pylist()
    assert sorted(scores_pdf.testresult_id) == sorted(valid_ids)
    assert scores_pdf.filter(like="_score").stack(future_stack=True).between(0, 1).all()

"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from harvane.catalog import QUERIES
from harvane.functions.times import HOUR, period_index
from harvane.operators import timeline
from harvane.operators.keyed import join_aggregates
from harvane.operators.trailing import with_trailing_summary
from tests.harness import physical_plan, session_settings

# A global aggregate has to merge its partial aggregates in a single partition.
SINGLE_ROW_RESULTS = {"count_testresults"}


@pytest.mark.parametrize("name", QUERIES)
def test_no_cross_join_single_partition_or_repeated_parse(
    spark, awkward_dir, monkeypatch, name
):
    plans = []
    for method in ("parquet", "save"):

        def record_and_write(
            writer, *args, write=getattr(DataFrameWriter, method), **options
        ):
            plans.append(physical_plan(writer._df))
            write(writer, *args, **options)

        monkeypatch.setattr(DataFrameWriter, method, record_and_write)
    plans.append(physical_plan(QUERIES[name](spark, awkward_dir)))

    plan_text = "\n".join(plans)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)
    assert "Exchange SinglePartition" not in plan_text or name in SINGLE_ROW_RESULTS
    assert len(re.findall(r"from_json\([\w(,]*StructField\(log,", plan_text)) <= 1


def test_analysis_does_not_shuffle(spark, sample_dir):
    plan = physical_plan(QUERIES["run_statistics"](spark, sample_dir))
    assert "Exchange" not in plan and "is_analyzed" not in plan
    assert len(re.findall(r"from_json\([\w(,]*StructField\(log,", plan)) == 1


@pytest.mark.parametrize("in_place", [True, False])
def test_lookup_uses_partition_pruning_and_predicate_pushdown(
    spark, sample_dir, tmp_path, in_place
):
    stored_df = spark.read.parquet(f"{sample_dir}/stored_statistics.parquet")
    if in_place:
        stored_df.write.parquet(
            f"{tmp_path}/stored_statistics.parquet", partitionBy="day_bucket"
        )
    query_dirs = [str(tmp_path)] if in_place else [sample_dir, str(tmp_path)]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result_df = QUERIES["latest_statistics"](spark, *query_dirs)
        plan = physical_plan(result_df)
    partition_dirs = {file.rpartition("/")[0] for file in result_df.inputFiles()}
    assert len(partition_dirs) == 31 and all(
        str(tmp_path) in path for path in partition_dirs
    )
    assert plan.count("Exchange") == 2
    assert (
        result_df.collect() == QUERIES["latest_statistics"](spark, sample_dir).collect()
    )
    days = re.findall(
        r"2024-\d\d-\d\d", re.search(r"PartitionFilters: \[[^]]*", plan)[0]
    )
    assert (min(days), max(days), len(days)) == ("2024-02-22", "2024-03-23", 31)
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(testresult_datetime_run", plan
    )
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(testcase_id", plan)


@pytest.mark.parametrize(
    "name", ["last_runs_per_testcase", "slowest_runs_per_day", "flaky_testcases"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize("name", ["scan_statistics", "filter_since"])
def test_testcase_filter_is_pushed_down_to_scan(spark, awkward_dir, name):
    testcase_id, expected_count = (
        QUERIES[name](spark, awkward_dir).groupBy("testcase_id").count().first()
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        result_df = QUERIES[name](spark, awkward_dir, testcase_id=testcase_id)
        assert "EqualTo(testcase_id" in physical_plan(result_df)
    assert result_df.count() == expected_count


def test_rolling_runtime_shuffles_once_without_hot_keys(spark, awkward_dir):
    rolling_df = QUERIES["rolling_runtime"](spark, awkward_dir)
    assert rolling_df.collect()
    assert physical_plan(rolling_df).count("Exchange hashpartitioning") == 1


@pytest.fixture
def one_hot_key(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(200_000, numPartitions=8).select(
        when(col("id") % 2 == 1, col("id") % 999).otherwise(0).alias("key"),
        timestamp_seconds(col("id") * 5).alias("at"),
    )


def test_timeline_spreads_hot_key_across_partitions(spark, one_hot_key):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = timeline.with_previous(
            one_hot_key, timeline.Timeline(["key"], "at"), ["at"]
        )
        partition_sizes = (
            df.groupBy(spark_partition_id()).agg(count("previous")).collect()
        )
    assert max(size for _, size in partition_sizes) < 200_000 / 5


def test_trailing_window_partitions_hot_key_by_hour(spark, one_hot_key):
    def count_hot_rows_per_partition(df):
        return dict(
            df.filter("key = 0").groupBy(spark_partition_id()).count().collect()
        )

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        summary_df = with_trailing_summary(
            one_hot_key, ["key"], "at", "key", 24, "recent"
        )
        by_hour_df = one_hot_key.repartition("key", period_index("at", HOUR))
        assert count_hot_rows_per_partition(
            summary_df.filter("recent.count > 0")
        ) == count_hot_rows_per_partition(by_hour_df)


def test_hot_join_key_triggers_aqe_skew_join(spark, one_hot_key):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_settings):
        aggregates_df = one_hot_key.groupBy("key").agg(F.max("at").alias("latest"))
        latest_df = join_aggregates(one_hot_key, aggregates_df, ["key"]).filter(
            "at >= latest"
        )
        counts_df = latest_df.groupBy("key").count()
        counts_df.collect()
    assert "skew=true" in physical_plan(counts_df)

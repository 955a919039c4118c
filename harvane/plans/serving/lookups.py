"""Batch processing of logged lookups, each with its own testcase, lower bound and request time.

The output can be far larger than the input tables, because popular testcases are requested
repeatedly. Rows are therefore ranked and counted *before* the fan-out join with the lookups, so
the output of the final join needs no further shuffle or sort.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
    zeroifnull,
)

from harvane.functions.columns import int_div
from harvane.functions.times import (
    BOUND_PATTERN,
    DAY,
    HOUR,
    parse_bound,
    add_seconds,
    seconds_between,
    utc_date,
)
from harvane.operators.keyed import join_aggregates, salted_join
from harvane.operators.timeline import (
    Timeline,
    as_of_join,
    with_previous,
    with_running_sum,
)
from harvane.plans.serving.latest import (
    RESULT_COLUMNS,
    DEFAULT_SINCE,
    MAX_LOOKBACK_DAYS,
    fill_missing_metrics,
)
from harvane.schemas import RUN_TIME
from harvane.sources.scratch import materialize

BUCKET_KEY = ("testcase_id", "day_bucket")

# Buckets are joined in slices of this many rows to distribute skewed keys across tasks.
ROWS_PER_SLICE = 512

# Skew threshold: buckets with more rows plus lookups than this are ranked in hourly blocks.
# Matches the number of rows Spark's window operator holds before switching to a spillable buffer.
MAX_WHOLE_BUCKET = 4096


class LookupPlan(NamedTuple):
    """The two sides of the join that matches lookups to their result rows.

    `rows` holds the stored rows of every requested bucket, with their `rank` in the bucket, newest
    first. `reads` has one row per valid lookup and bucket: `takes` is the number of top-ranked rows
    to read, `taken_before` is the offset from newer buckets, and `total` is the lookup's row count.
    A lookup with no buckets has a single read with `takes` set to 0.
    """

    reads: DataFrame
    rows: DataFrame


def parse_since(lookups: DataFrame) -> DataFrame:
    """Deduplicate lookups and parse each bound into `since`, setting `reject_reason` on failure."""
    raw_bound = coalesce("min_datetime_run", lit(DEFAULT_SINCE))
    reject_reason = (
        when(raw_bound == "", "empty_bound")
        .when(~raw_bound.rlike(BOUND_PATTERN), "malformed_bound")
        .when(isnull("since"), "impossible_time")
    )
    parsed = lookups.distinct().withColumn("since", parse_bound(raw_bound))
    return parsed.withColumn("reject_reason", reject_reason)


def find_invalid_lookups(lookups: DataFrame) -> DataFrame:
    """Return the distinct lookups with an invalid bound, along with their `reject_reason`."""
    return parse_since(lookups).filter(isnull("since")).drop("since")


def limit_lookback(lookups: DataFrame, max_days: int = MAX_LOOKBACK_DAYS) -> DataFrame:
    """Return valid lookups with `lower_bound`: `since`, at most `max_days` before the request."""
    earliest_allowed = add_seconds("requested_at", -max_days * DAY)
    return (
        parse_since(lookups)
        .filter(isnotnull("since"))
        .withColumn("lower_bound", greatest("since", earliest_allowed))
        .select("lookup_id", "testcase_id", "requested_at", "lower_bound")
    )


def explode_day_buckets(
    bounded_lookups: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Explode each lookup into one row per day, from the request date back to the lower bound.

    `bucket_no` starts at 1. A bound after the request date yields no rows, or a single row with a
    null day if `keep_empty` is set.
    """
    end_date = utc_date("requested_at")
    start_date = utc_date("lower_bound")
    num_days = datediff(end_date, start_date) + 1
    explode = explode_outer if keep_empty else F.explode
    return bounded_lookups.withColumn(
        "bucket_no", explode(when(num_days > 0, sequence(lit(1), num_days)))
    ).withColumn("day_bucket", date_sub(end_date, col("bucket_no") - 1).cast("string"))


def union_day_buckets(statistics: DataFrame, buckets: DataFrame) -> DataFrame:
    """Semi-join the statistics with the given `(testcase_id, day_bucket)` keys in a single scan."""
    return join_aggregates(
        statistics, buckets.select(*BUCKET_KEY).distinct(), BUCKET_KEY, "semi"
    )


def count_bucket_rows(lookups: DataFrame, statistics: DataFrame) -> DataFrame:
    """Count the stored rows in every bucket that each valid lookup reads."""
    row_counts = statistics.groupBy(*BUCKET_KEY).count()
    return join_aggregates(
        explode_day_buckets(limit_lookback(lookups)), row_counts, BUCKET_KEY, "left"
    ).select(
        "lookup_id",
        "bucket_no",
        "day_bucket",
        "lower_bound",
        zeroifnull("count").alias("stored_rows"),
    )


def plan_lookups(lookups: DataFrame, statistics: DataFrame) -> LookupPlan:
    """Rank the rows of every requested bucket and count how many of them each lookup reads.

    One running count provides both: each lookup's lower bound is inserted as a zero-weight marker
    among the bucket's rows, newest first, so the count at the marker is the number of rows to read.
    Counting in hourly blocks takes three shuffles instead of one, so only skewed buckets are split.
    """
    lookup_buckets = explode_day_buckets(limit_lookback(lookups), keep_empty=True)
    skewed_keys = materialize(_find_skewed_buckets(statistics, lookup_buckets))
    join_condition = [
        lookup_buckets[column].eqNullSafe(skewed_keys[column]) for column in BUCKET_KEY
    ]
    non_skewed_counts = _running_count(
        union_day_buckets(
            statistics.join(skewed_keys, list(BUCKET_KEY), "anti"), lookup_buckets
        ),
        lookup_buckets.join(skewed_keys, join_condition, "anti"),
        block_seconds=None,
    )
    skewed_counts = _running_count(
        union_day_buckets(statistics, skewed_keys),
        lookup_buckets.join(skewed_keys, join_condition, "semi"),
        block_seconds=HOUR,
    )
    running_counts = materialize(non_skewed_counts.unionByName(skewed_counts))

    lookup_window = Window.partitionBy("lookup_id")
    reads = running_counts.filter(col("weight") == 0).select(
        *BUCKET_KEY,
        "lookup_id",
        coalesce("bucket_no", lit(1)).alias("bucket_no"),
        col("rank").alias("takes"),
        (F.sum("rank").over(lookup_window.orderBy("bucket_no")) - col("rank")).alias(
            "taken_before"
        ),
        F.sum("rank").over(lookup_window).alias("total"),
    )
    ranked = running_counts.filter(col("weight") == 1).select(
        *BUCKET_KEY, "rank", *RESULT_COLUMNS
    )
    return LookupPlan(reads, ranked)


def execute_lookup_plan(plan: LookupPlan) -> DataFrame:
    """Join each lookup to its result rows, adding their position in the result as `row_no`."""
    slice_ids = sequence(lit(0), int_div(col("takes") - 1, ROWS_PER_SLICE))
    reads = plan.reads.filter(col("takes") > 0).withColumn(
        "slice", F.explode(slice_ids)
    )
    rows = plan.rows.withColumn("slice", int_div(col("rank") - 1, ROWS_PER_SLICE))
    return (
        salted_join(reads, rows, [*BUCKET_KEY, "slice"])
        .filter(col("rank") <= col("takes"))
        .withColumn("row_no", col("taken_before") + col("rank"))
    )


def answer_lookups(lookups: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return the same rows as `latest_statistics` for every valid lookup."""
    return execute_lookup_plan(plan_lookups(lookups, statistics)).select(
        "lookup_id", "row_no", *RESULT_COLUMNS
    )


def compute_freshness(lookups: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return the testcase's latest run and its age as of each lookup, including invalid lookups."""
    distinct_lookups = lookups.select(
        "lookup_id", "testcase_id", "requested_at"
    ).distinct()
    runs = statistics.select(
        *BUCKET_KEY, RUN_TIME, "testresult_id", "runtime_milliseconds"
    )
    timeline = Timeline(["testcase_id"], RUN_TIME, ["day_bucket"])
    latest_run_time = col("newest")[RUN_TIME]
    return as_of_join(
        distinct_lookups, "requested_at", runs, timeline, "newest"
    ).select(
        "lookup_id",
        latest_run_time.alias("newest_run"),
        "newest.testresult_id",
        "newest.runtime_milliseconds",
        seconds_between(latest_run_time, "requested_at").alias("age_seconds"),
    )


def count_redundant_lookups(lookups: DataFrame, statistics: DataFrame) -> DataFrame:
    """Count, per requested testcase, the lookups with no new run since the previous lookup.

    These would be cache hits if results were cached and invalidated on each new run.
    """
    lookup_events = lookups.select(
        "testcase_id", col("requested_at").alias(RUN_TIME), "lookup_id"
    )
    events = lookup_events.distinct().unionByName(
        statistics.select("testcase_id", RUN_TIME), allowMissingColumns=True
    )
    # Runs have a null `lookup_id`, so they sort before lookups with the same timestamp.
    timeline = Timeline(["testcase_id"], RUN_TIME, ["lookup_id"])
    return (
        with_previous(events, timeline, ["lookup_id"])
        .filter(isnotnull("lookup_id"))
        .groupBy("testcase_id")
        .agg(
            count("*").alias("lookups"), count("previous.lookup_id").alias("redundant")
        )
        .withColumn("redundant_share", col("redundant") / col("lookups"))
    )


def _find_skewed_buckets(statistics: DataFrame, lookup_buckets: DataFrame) -> DataFrame:
    """Return the requested buckets whose rows plus lookups exceed `MAX_WHOLE_BUCKET`."""
    stored_keys = statistics.select(*BUCKET_KEY, lit(False).alias("is_lookup"))
    lookup_keys = lookup_buckets.select(*BUCKET_KEY, lit(True).alias("is_lookup"))
    return (
        stored_keys.unionByName(lookup_keys)
        .groupBy(*BUCKET_KEY)
        .agg((bool_or("is_lookup") & (count("*") > MAX_WHOLE_BUCKET)).alias("is_busy"))
        .filter("is_busy")
        .select(*BUCKET_KEY)
    )


def _running_count(
    statistics: DataFrame, lookup_buckets: DataFrame, block_seconds: int | None
) -> DataFrame:
    """Union rows (`weight` 1) and markers (`weight` 0), with a running sum per bucket as `rank`."""
    markers = lookup_buckets.select(
        *BUCKET_KEY, "lookup_id", "bucket_no", col("lower_bound").alias(RUN_TIME)
    ).withColumn("weight", lit(0))
    rows = fill_missing_metrics(statistics).select(
        *BUCKET_KEY, *RESULT_COLUMNS, lit(1).alias("weight")
    )
    timeline = Timeline(
        BUCKET_KEY, RUN_TIME, ["weight"], descending=True, block_seconds=block_seconds
    )
    events = rows.unionByName(markers, allowMissingColumns=True)
    return with_running_sum(events, timeline, "weight", "rank")

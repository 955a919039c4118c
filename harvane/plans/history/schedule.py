"""When runs happen: holes in a testcase's schedule, and the load on the browser fleet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

from harvane.functions.columns import int_div, make_struct
from harvane.functions.times import HOUR, period_index, period_start, seconds_between
from harvane.operators.keyed import join_aggregates
from harvane.operators.percentiles import exact_median
from harvane.operators.timeline import Timeline, with_previous
from harvane.schemas import RUN_TIME, RUNTIME
from harvane.sources.scratch import materialize


def missed_runs(statistics: DataFrame, min_gaps: int = 10) -> DataFrame:
    """Return the gaps between runs that exceed 1.5 times their testcase's median gap.

    `missed` is the number of runs expected within the gap, based on the median gap.
    """
    start_times = statistics.select(
        "testcase_id", period_start(RUN_TIME, 1).alias("gap_end")
    ).distinct()
    gaps = materialize(
        with_previous(start_times, Timeline(["testcase_id"], "gap_end"), ["gap_end"])
        .filter(isnotnull("previous"))
        .select("testcase_id", col("previous.gap_end").alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )
    gap_stats = exact_median(
        gaps, ["testcase_id"], "gap_seconds", "usual_gap_seconds", "gaps"
    )
    gap = col("gap_seconds")
    median_gap = col("usual_gap_seconds")
    return (
        join_aggregates(
            gaps,
            gap_stats.filter(col("gaps") >= min_gaps).drop("gaps"),
            ["testcase_id"],
        )
        .filter(2 * gap > 3 * median_gap)
        .withColumn("missed", int_div(2 * gap + median_gap, 2 * median_gap) - 1)
    )


def compute_peak_concurrency(statistics: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent runs, measured at run starts, for each hour with a start.

    Uses a sweep line over start and end events, netted per timestamp. Each hour is a separate
    window partition, seeded with the number of runs carried over from earlier hours.
    """
    end_time = timestamp_micros(
        unix_micros(RUN_TIME) + col(RUNTIME).cast("long") * 1000
    )
    runs = statistics.filter(col(RUNTIME) > 0).withColumns(
        {"start": col(RUN_TIME), "end": end_time}
    )

    def make_event(time_col: str, delta: int, start_count: int) -> Column:
        return make_struct(at=time_col, change=lit(delta), starts=lit(start_count))

    carryover_events = (
        runs.groupBy(
            period_index("start", HOUR).alias("first"),
            period_index("end", HOUR).alias("last"),
        )
        .count()
        .filter(col("last") > col("first"))
        .withColumn("hour", explode(sequence(col("first") + 1, "last")))
        .select(timestamp_seconds(col("hour") * HOUR), "count", lit(0))
    )
    sweep_window = Window.partitionBy("hour_start").orderBy("at")
    return (
        runs.select(inline(array(make_event("start", 1, 1), make_event("end", -1, 0))))
        .union(carryover_events)
        .groupBy("at")
        .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
        .withColumn("hour_start", period_start("at", HOUR))
        .withColumn("under_way", F.sum("change").over(sweep_window))
        .filter(col("starts") > 0)
        .groupBy("hour_start")
        .agg(
            F.sum("starts").alias("started_runs"),
            F.max("under_way").alias("peak_runs"),
            min_by("at", struct(-col("under_way"), "at")).alias("peak_at"),
        )
    )

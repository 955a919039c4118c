"""Streaming sinks for staged runs: hourly totals, host alerts, and runs joined with reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    size,
)

from harvane.functions.http import in_status_class
from harvane.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    day_bucket,
    period_start,
    add_seconds,
)
from harvane.operators.keyed import latest_by_key
from harvane.plans.analysis.captures import (
    RUN_COLUMNS,
    explode_requests,
    get_valid_runs,
)
from harvane.plans.analysis.statistics import with_day_bucket, with_status_counts
from harvane.plans.history.summaries import RESPONSE_TOTALS, response_total_aggregates
from harvane.schemas import RUNTIME
from harvane.sources.scratch import materialize
from harvane.sources.table import Batch, Table


class HourlyStatusSink:
    """Aggregates run counts, maximum runtime and response totals per testcase and hour."""

    def __init__(self, spark: SparkSession, root: str):
        self.hours = Table(
            spark,
            f"{root}/hours",
            "testcase_id STRING, hour_start TIMESTAMP, runs BIGINT, empty_runs BIGINT, "
            "max_runtime_ms INT, responses_2xx BIGINT, responses_4xx BIGINT, responses_5xx BIGINT, "
            "day_bucket STRING",
            partition_by="day_bucket",
            sort_by=["testcase_id", "hour_start"],
        )

    def apply(self, testresults: DataFrame, batch: Batch) -> None:
        """Merge one micro-batch of runs into the hourly totals."""
        totals = (
            with_status_counts(get_valid_runs(testresults, "status"))
            .groupBy(
                "testcase_id", period_start("datetime_run", HOUR).alias("hour_start")
            )
            .agg(
                count("*").alias("runs"),
                count_if(size("requests") == 0).alias("empty_runs"),
                F.max(RUNTIME).alias("max_runtime_ms"),
                *response_total_aggregates(),
            )
            .withColumn("day_bucket", day_bucket("hour_start"))
        )
        self.hours.merge(
            materialize(totals), ["testcase_id", "hour_start"], self._add, batch
        )

    def read(self) -> DataFrame:
        """Return the current hourly totals."""
        return self.hours.read().drop("day_bucket")

    @staticmethod
    def _add(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("runs", "empty_runs", *RESPONSE_TOTALS)
        )
        return (
            existing.unionByName(incoming)
            .groupBy("day_bucket", "testcase_id", "hour_start")
            .agg(F.max("max_runtime_ms").alias("max_runtime_ms"), *sums)
        )


class HostErrorAlertsSink:
    """Flags one-hour sliding windows in which a host has a high 5xx error rate.

    Counts are retained for all windows, so that late-arriving runs can raise or retract an alert.
    """

    MIN_ERRORS = 3
    MIN_ERROR_PERCENT = 20
    WINDOW = HOUR
    SLIDE = 15 * MINUTE

    def __init__(self, spark: SparkSession, root: str):
        table_spec = (
            "host STRING, window_start TIMESTAMP, requests BIGINT, responses_5xx BIGINT, "
            "day_bucket STRING",
            "day_bucket",
            ["host", "window_start"],
        )
        self.windows = Table(spark, f"{root}/windows", *table_spec)
        self.alerts = Table(spark, f"{root}/alerts", *table_spec)

    def apply(self, testresults: DataFrame, batch: Batch) -> None:
        """Add one micro-batch to the window counts and recompute alerts for the affected days."""
        slide_start = period_start("datetime_run", self.SLIDE)
        slide_counts = materialize(
            explode_requests(testresults, "host", "status")
            .filter(isnotnull("host"))
            .groupBy("host", slide_start.alias("slide"))
            .agg(
                count("*").alias("requests"),
                count_if(in_status_class("status", 500)).alias("responses_5xx"),
            )
        )
        window = F.window("slide", f"{self.WINDOW} seconds", f"{self.SLIDE} seconds")
        window_counts = slide_counts.select(
            "host", window["start"].alias("window_start"), "requests", "responses_5xx"
        ).withColumn("day_bucket", day_bucket("window_start"))
        self.windows.merge(window_counts, ["host", "window_start"], self._add, batch)

        days = self.windows.partitions_of(window_counts)
        errors = col("responses_5xx")
        has_high_error_rate = errors * 100 >= col("requests") * self.MIN_ERROR_PERCENT
        alerts = self.windows.read(days).filter(
            has_high_error_rate & (errors >= self.MIN_ERRORS)
        )
        self.alerts.replace(alerts, days, batch)

    def read(self) -> DataFrame:
        """Return the current alerts."""
        return self.alerts.read().drop("day_bucket")

    @staticmethod
    def _add(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            existing.unionByName(incoming)
            .groupBy("day_bucket", "host", "window_start")
            .agg(
                F.sum("requests").alias("requests"),
                F.sum("responses_5xx").alias("responses_5xx"),
            )
        )


class RunsWithReportsSink:
    """Left-joins each valid run to its latest report received within an hour after it started.

    Either side may arrive first. A matching report falls on the run's day or the next, so a batch
    reads and rewrites only the day partitions around its own rows.
    """

    TIMELY_SECONDS = HOUR

    def __init__(self, spark: SparkSession, root: str):
        self.reports = Table(
            spark,
            f"{root}/reports",
            "testresult_id STRING, report_id BIGINT, received_at TIMESTAMP, exit_code STRING, "
            "received_day STRING",
            partition_by="received_day",
            sort_by=["testresult_id"],
        )
        self.matches = Table(
            spark,
            f"{root}/matches",
            "testresult_id STRING, testcase_id STRING, runtime_milliseconds INT, "
            "number_of_500 INT, report_id BIGINT, exit_code STRING, datetime_run TIMESTAMP, "
            "day_bucket STRING",
            partition_by="day_bucket",
            sort_by=["testresult_id"],
        )

    @staticmethod
    def arrivals(testresults: DataFrame, reports: DataFrame) -> DataFrame:
        """Union both streams, keeping the columns the join needs. Only reports have `report_id`."""
        runs = with_status_counts(get_valid_runs(testresults, "status"))
        return runs.select(*RUN_COLUMNS, RUNTIME, "number_of_500").unionByName(
            reports.select("testresult_id", "report_id", "received_at", "exit_code"),
            allowMissingColumns=True,
        )

    def apply(self, events: DataFrame, batch: Batch) -> None:
        """Append one micro-batch's reports and recompute the join for the affected days."""
        events = materialize(events)
        events_with_day = events.withColumn("received_day", day_bucket("received_at"))
        self.reports.append(events_with_day.filter(isnotnull("report_id")), batch)

        earliest_start = add_seconds("received_at", -self.TIMELY_SECONDS)
        run_times = array_compact(array("datetime_run", "received_at", earliest_start))
        timestamps = events.select(explode(run_times).alias("at"))
        day_pairs = timestamps.select(
            day_bucket("at"), day_bucket(add_seconds("at", DAY))
        ).distinct()
        next_day_by_day = dict(day_pairs.collect())
        days = list(next_day_by_day)

        new_runs = with_day_bucket(events.filter(isnull("report_id")))
        runs = self.matches.read(days).union(self.matches.padded(new_runs))
        reports = self.reports.read({*days, *next_day_by_day.values()})
        self.matches.replace(
            self._match(runs.drop("report_id", "exit_code"), reports), days, batch
        )

    def read(self) -> DataFrame:
        """Return all runs processed so far, including unmatched ones."""
        return self.matches.read().drop("datetime_run", "day_bucket")

    def _match(self, runs: DataFrame, reports: DataFrame) -> DataFrame:
        deadline = add_seconds("datetime_run", self.TIMELY_SECONDS)
        on_time = reports.join(
            runs.select("testresult_id", "datetime_run"), "testresult_id"
        ).filter(col("received_at").between(col("datetime_run"), deadline))
        latest = latest_by_key(on_time, ["testresult_id"], ["report_id"])
        return runs.join(
            latest.select("testresult_id", "report_id", "exit_code"),
            "testresult_id",
            "left",
        )

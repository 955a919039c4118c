"""Streaming sinks for the report feed: latest reports, testcase states and failure sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from harvane.functions.times import HOUR, day_bucket, add_seconds
from harvane.operators.keyed import join_aggregates, latest_by_key
from harvane.operators.timeline import Timeline, sessionize
from harvane.plans.analysis.statistics import with_day_bucket
from harvane.plans.reliability.outcomes import extract_verdicts
from harvane.sources.scratch import materialize
from harvane.sources.table import Batch, Table
from harvane.streaming.runner import MergeOnReadTable, replace_rows, filter_new_rows

_VERDICT_COLUMNS = ("report_id", "testcase_id", "datetime_run", "exit_code")
_VERDICT_SCHEMA = (
    "testresult_id STRING, report_id BIGINT, testcase_id STRING, datetime_run TIMESTAMP, "
    "exit_code STRING"
)


class LatestReportsSink:
    """Maintains the latest report per run, with its version count and first arrival time.

    Runs are partitioned by the day their first report was received. A batch writes only the runs
    that it inserts or updates.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.seen = Table(
            spark,
            f"{root}/seen",
            "report_id BIGINT, received_day STRING",
            partition_by="received_day",
            sort_by=["report_id"],
        )
        latest_table = Table(
            spark,
            f"{root}/latest",
            f"{_VERDICT_SCHEMA}, versions BIGINT, first_received_at TIMESTAMP, received_day STRING",
            partition_by="received_day",
            sort_by=["testresult_id"],
        )
        self.latest = MergeOnReadTable(latest_table, "testresult_id", "versions")

    def apply(self, reports: DataFrame, batch: Batch) -> None:
        """Upsert one micro-batch of reports into the table."""
        incoming = materialize(_with_received_day(reports).distinct())
        new_reports = filter_new_rows(self.seen, incoming, "report_id")
        new_versions = new_reports.withColumns(
            {"versions": lit(1), "first_received_at": col("received_at")}
        )
        existing = self.latest.matches(new_reports)
        merged = (
            existing.union(self.latest.table.padded(new_versions))
            .groupBy("testresult_id")
            .agg(
                F.max(struct(*_VERDICT_COLUMNS)).alias("current"),
                F.sum("versions").alias("versions"),
                F.min("first_received_at").alias("first_received_at"),
            )
            .select("testresult_id", "current.*", "versions", "first_received_at")
            .withColumn("received_day", day_bucket("first_received_at"))
        )
        self.latest.revise(existing, merged, batch)
        # Mark reports as seen last, so that a replay after a crash finds the same new reports.
        self.seen.append(new_reports, batch)

    def read(self) -> DataFrame:
        """Return one row per run."""
        return self.latest.read().drop("received_day")


class LiveStatusSink:
    """Tracks whether each testcase is up or down, since when, and for how many consecutive runs.

    Reports of new runs extend a testcase's stored streak incrementally. A late or revised report
    can split or merge old streaks, or move a run to another testcase, so the latest report of every
    run is stored too. A testcase is recomputed from that history only if such a report can affect
    its current streak. Runs before `last_other_run`, its last run in the opposite state, cannot.
    """

    def __init__(self, spark: SparkSession, root: str):
        current_table = Table(
            spark,
            f"{root}/current_reports",
            f"{_VERDICT_SCHEMA}, received_day STRING",
            partition_by="received_day",
            sort_by=["testresult_id"],
        )
        self.current = MergeOnReadTable(current_table, "testresult_id", "report_id")
        self.states = Table(
            spark,
            f"{root}/states",
            "testcase_id STRING, state STRING, state_since TIMESTAMP, streak_runs BIGINT, "
            "last_run TIMESTAMP, last_testresult_id STRING, last_other_run TIMESTAMP",
        )

    def apply(self, reports: DataFrame, batch: Batch) -> None:
        """Update the testcase states from one micro-batch of reports."""
        run_key = ["testresult_id"]
        incoming = self.current.table.padded(_with_received_day(reports))
        existing = self.current.matches(incoming)
        # The stored report takes precedence over duplicate or outdated ones, making them no-ops.
        candidates = existing.withColumn("is_stored", lit(True)).unionByName(
            incoming.withColumn("is_stored", lit(False))
        )
        latest = latest_by_key(candidates, run_key, ["report_id", "is_stored"])
        upserts = materialize(latest.filter(~col("is_stored")).drop("is_stored"))
        superseded = existing.join(upserts, run_key, "semi")

        # Write states first: only the superseded reports record a run's previous testcase.
        self.states.replace(
            self._closing_streak(self._pieces(upserts, superseded)), batch=batch
        )
        self.current.revise(superseded, upserts, batch)

    def read(self) -> DataFrame:
        """Return one row per testcase that has at least one verdict."""
        return self.states.read().drop("last_other_run")

    def _pieces(self, upserts: DataFrame, superseded: DataFrame) -> DataFrame:
        """Return the partial streaks that determine all states once `upserts` replace `superseded`."""
        states = self.states.read()
        run_time = col("datetime_run")
        is_before_last_other = (run_time < col("last_other_run")).eqNullSafe(True)
        invalidated_ids = materialize(
            upserts.unionByName(superseded)
            .join(states, "testcase_id")
            .filter((run_time <= col("last_run")) & ~is_before_last_other)
            .select("testcase_id")
            .distinct()
        )
        valid_states = states.join(invalidated_ids, "testcase_id", "anti")
        reports = upserts.join(valid_states, "testcase_id", "left").filter(
            ~is_before_last_other
        )
        reports = reports.select(*upserts.columns)
        if not invalidated_ids.isEmpty():
            history = self.current.read().join(invalidated_ids, "testcase_id", "semi")
            reports = reports.unionByName(
                history.join(superseded, "testresult_id", "anti")
            )
        return valid_states.unionByName(
            self._single_streaks(reports), allowMissingColumns=True
        )

    @staticmethod
    def _single_streaks(reports: DataFrame) -> DataFrame:
        """Convert each verdict to a streak of length one."""
        return extract_verdicts(reports).select(
            "testcase_id",
            when(col("failed"), "down").otherwise("up").alias("state"),
            col("datetime_run").alias("state_since"),
            lit(1).alias("streak_runs"),
            col("datetime_run").alias("last_run"),
            col("testresult_id").alias("last_testresult_id"),
        )

    @staticmethod
    def _closing_streak(streaks: DataFrame) -> DataFrame:
        """Merge the partial streaks that follow each testcase's last state change.

        These all come after the last streak in the opposite state, so two aggregations suffice.
        """
        sort_key = struct("last_run", "last_testresult_id")
        is_up = col("state") == "up"
        last_per_state = streaks.groupBy("testcase_id").agg(
            F.max(when(is_up, sort_key)).alias("last_up"),
            F.max(when(~is_up, sort_key)).alias("last_down"),
        )
        last_other = when(is_up, col("last_down")).otherwise(col("last_up"))
        return (
            join_aggregates(streaks, last_per_state, ["testcase_id"])
            .filter(last_other.isNull() | (sort_key > last_other))
            .groupBy("testcase_id", "state")
            .agg(
                F.min("state_since").alias("state_since"),
                F.sum("streak_runs").alias("streak_runs"),
                F.max("last_run").alias("last_run"),
                max_by("last_testresult_id", sort_key).alias("last_testresult_id"),
                F.max(coalesce(last_other["last_run"], "last_other_run")).alias(
                    "last_other_run"
                ),
            )
        )


class FailureSessionsSink:
    """Sessionizes each testcase's failure reports with a maximum gap of six hours.

    A batch can only change sessions that end no more than that gap before the testcase's earliest
    new failure, so only that tail of the failure log is sessionized again.
    """

    MAX_GAP_SECONDS = 6 * HOUR

    def __init__(self, spark: SparkSession, root: str):
        self.failures = Table(
            spark,
            f"{root}/failures",
            "report_id BIGINT, testcase_id STRING, datetime_run TIMESTAMP, day_bucket STRING",
            partition_by="day_bucket",
            sort_by=["testcase_id"],
        )
        self.sessions = Table(
            spark,
            f"{root}/sessions",
            "testcase_id STRING, first_failure TIMESTAMP, last_failure TIMESTAMP, reports BIGINT, "
            "day_bucket STRING",
            partition_by="day_bucket",
            sort_by=["testcase_id"],
        )

    def apply(self, reports: DataFrame, batch: Batch) -> None:
        """Append one micro-batch's failures to the log, then extend, merge or open sessions."""
        failed = with_day_bucket(extract_verdicts(reports).filter("failed"))
        incoming = materialize(self.failures.padded(failed).distinct())
        self.failures.append(
            filter_new_rows(self.failures, incoming, "report_id"), batch
        )

        earliest = incoming.groupBy("testcase_id").agg(
            F.min("datetime_run").alias("since")
        )
        stale = join_aggregates(self.sessions.read(), earliest, ["testcase_id"]).filter(
            add_seconds("last_failure", self.MAX_GAP_SECONDS) >= col("since")
        )
        lower_bounds = (
            earliest.union(stale.select("testcase_id", "first_failure"))
            .groupBy("testcase_id")
            .agg(F.min("since").alias("since"))
        )
        first_day = lower_bounds.agg(F.min(day_bucket("since"))).first()[0]
        recent = self.failures.read().filter(col("day_bucket") >= first_day)
        affected = join_aggregates(recent, lower_bounds, ["testcase_id"]).filter(
            col("datetime_run") >= col("since")
        )
        replace_rows(
            self.sessions,
            stale,
            self._cut(affected),
            ["testcase_id", "first_failure"],
            batch,
        )

    def read(self) -> DataFrame:
        """Return one row per session."""
        return self.sessions.read().drop("day_bucket")

    def _cut(self, failures: DataFrame) -> DataFrame:
        def exceeds_max_gap(previous: Column, current: Column) -> Column:
            session_timeout = add_seconds(
                previous["datetime_run"], self.MAX_GAP_SECONDS
            )
            return current["datetime_run"] > session_timeout

        timeline = Timeline(["testcase_id"], "datetime_run", ["report_id"])
        return sessionize(failures, timeline, exceeds_max_gap).select(
            "testcase_id",
            col("first.datetime_run").alias("first_failure"),
            col("last.datetime_run").alias("last_failure"),
            col("length").alias("reports"),
            day_bucket("first.datetime_run").alias("day_bucket"),
        )


def _with_received_day(reports: DataFrame) -> DataFrame:
    """Select the verdict columns and add the `received_day` partition column."""
    received_day = day_bucket("received_at").alias("received_day")
    return reports.select(
        "testresult_id", *_VERDICT_COLUMNS, "received_at", received_day
    )

"""Cross-table reconciliation and data quality metrics for completeness and timeliness."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    min_by,
    size,
    struct,
    unix_seconds,
    when,
)

from harvane.functions.columns import array_count, at_least_zero, sum_or_zero
from harvane.functions.times import HOUR, utc_date
from harvane.operators.keyed import top_n_by_key
from harvane.operators.percentiles import exact_percentiles
from harvane.plans.analysis.captures import PHASES, get_valid_runs
from harvane.plans.reliability.outcomes import get_latest_outcomes
from harvane.schemas import RUN_TIME
from harvane.sources.scratch import materialize


def reconcile_runs(
    reports: DataFrame, testresults: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Return runs that are not in the expected final state: reported, stored once and no longer staged.

    `state` is the first match among `restaged` (staged and stored), `pending` (staged), `lost`
    (only reported), `stored_repeatedly` and `unreported`.
    """
    ids_by_source = _union_by_name(
        reports.select("testresult_id", lit("reports").alias("source")),
        testresults.select("testresult_id", lit("staging").alias("source")),
        statistics.select("testresult_id", lit("statistics").alias("source")),
    )
    source = col("source")
    is_staged = col("staged")
    stored_rows = col("stored_rows")
    state = (
        when(is_staged & (stored_rows > 0), "restaged")
        .when(is_staged, "pending")
        .when(stored_rows == 0, "lost")
        .when(stored_rows > 1, "stored_repeatedly")
        .when(~col("reported"), "unreported")
    )
    return (
        ids_by_source.filter(isnotnull("testresult_id"))
        .groupBy("testresult_id")
        .agg(
            bool_or(source == "reports").alias("reported"),
            bool_or(source == "staging").alias("staged"),
            count_if(source == "statistics").alias("stored_rows"),
        )
        .select(
            "testresult_id", state.alias("state"), "reported", "staged", "stored_rows"
        )
        .filter(isnotnull("state"))
    )


def build_health_summary(
    statistics: DataFrame,
    testresults: DataFrame,
    reports: DataFrame,
    lookups: DataFrame,
) -> DataFrame:
    """Summarize each testcase's stored history, backlog, latest outcome and lookup count.

    Testcases that appear only in lookups are excluded, because callers also request nonexistent ones.
    """
    is_known = lit(True).alias("is_known")
    stored_summary = statistics.groupBy("testcase_id").agg(
        count("*").alias("stored_rows"),
        F.max(RUN_TIME).alias("last_stored_run"),
        is_known,
    )
    staged_counts = testresults.groupBy("testcase_id").agg(
        count("*").alias("staged_runs"), is_known
    )
    latest_outcomes = (
        get_latest_outcomes(reports)
        .groupBy("testcase_id")
        .agg(
            F.max(struct("datetime_run", "testresult_id", "failed")).alias("verdict"),
            is_known,
        )
    )
    lookup_counts = lookups.groupBy("testcase_id").agg(
        count_distinct("lookup_id").alias("lookup_count")
    )
    return (
        _union_by_name(stored_summary, staged_counts, latest_outcomes, lookup_counts)
        .groupBy("testcase_id")
        .agg(
            sum_or_zero("stored_rows").alias("stored_rows"),
            F.max("last_stored_run").alias("last_stored_run"),
            sum_or_zero("staged_runs").alias("staged_runs"),
            F.max("verdict.datetime_run").alias("last_outcome_at"),
            F.max("verdict.failed").alias("last_failed"),
            sum_or_zero("lookup_count").alias("lookup_count"),
            F.max("is_known").alias("is_known"),
        )
        .filter(col("is_known") & isnotnull("testcase_id"))
        .drop("is_known")
    )


def compute_arrival_lag(
    reports: DataFrame, late_after_seconds: int = HOUR
) -> DataFrame:
    """Summarize the lag between each run and its first report, per arrival day.

    This shows how long late-arriving data keeps changing a day's metrics. A run's first report has
    the lowest `report_id`. An *early* report has a run time after its arrival, suggesting clock skew.
    """
    first_reports = top_n_by_key(reports, ["testresult_id"], ["report_id"], 1)
    lags = materialize(
        first_reports.filter(isnotnull("datetime_run")).select(
            utc_date("received_at").alias("received_day"),
            (unix_seconds("received_at") - unix_seconds("datetime_run")).alias("lag"),
        )
    )
    percentiles = {"p50_lag_seconds": 50, "p99_lag_seconds": 99, "max_lag_seconds": 100}
    return (
        lags.groupBy("received_day")
        .agg(
            count("*").alias("runs"),
            count_if(col("lag") > late_after_seconds).alias("late_runs"),
            count_if(col("lag") < 0).alias("early_runs"),
        )
        .join(
            exact_percentiles(lags, ["received_day"], "lag", percentiles),
            "received_day",
        )
    )


def compute_bucket_skew(statistics: DataFrame) -> DataFrame:
    """Compute the distribution of rows per testcase in each day bucket, and find the largest testcase.

    Lookups and the JSON export both operate per testcase and day, so the largest group bounds both.
    """
    row_counts = materialize(statistics.groupBy("day_bucket", "testcase_id").count())
    largest_testcase = min_by("testcase_id", struct(-col("count"), "testcase_id"))
    percentiles = {"p50_rows": 50, "p99_rows": 99, "max_rows": 100}
    distribution = exact_percentiles(
        row_counts, ["day_bucket"], "count", percentiles, "testcases"
    )
    return (
        row_counts.groupBy("day_bucket")
        .agg(
            F.sum("count").alias("stored_rows"),
            largest_testcase.alias("largest_testcase_id"),
        )
        .join(distribution, "day_bucket")
    )


def profile_capture_quality(testresults: DataFrame) -> DataFrame:
    """Count requests with missing or inconsistent fields in valid runs, per browser version.

    A request can fail several checks: `no_status`, `no_host`, `unknown_size` (null or negative body
    size), `no_page` (`pageref` matches no page in the capture) and `timing_mismatches` (the phase
    timings do not sum to the duration).
    """
    browser_cols = ("browser_name", "browser_version")
    runs = get_valid_runs(
        testresults,
        *browser_cols,
        "page_ids",
        "pageref",
        "status",
        "host",
        "body_size",
        *PHASES,
    )

    def has_no_page(request: Column) -> Column:
        return ~array_contains("page_ids", request["pageref"]).eqNullSafe(True)

    def has_timing_mismatch(request: Column) -> Column:
        phase_total = sum(
            at_least_zero(request[phase]).cast("long") for phase in PHASES
        )
        return request["duration_ms"] != phase_total

    quality_checks = {
        "no_status": lambda request: request["status"].isNull(),
        "no_host": lambda request: request["host"].isNull(),
        "unknown_size": lambda request: request["body_size"].isNull()
        | (request["body_size"] < 0),
        "no_page": has_no_page,
        "timing_mismatches": has_timing_mismatch,
    }
    per_run_counts = runs.fillna("", list(browser_cols)).select(
        *browser_cols,
        size("requests").alias("request_count"),
        *(
            array_count("requests", predicate).alias(name)
            for name, predicate in quality_checks.items()
        ),
    )
    return per_run_counts.groupBy(*browser_cols).agg(
        count("*").alias("runs"),
        count_if(col("request_count") == 0).alias("empty_runs"),
        F.sum("request_count").alias("requests"),
        *(F.sum(name).alias(name) for name in quality_checks),
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

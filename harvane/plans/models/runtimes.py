"""Runtime models: trend, forecast and cost breakdown."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    cos,
    count,
    count_distinct,
    desc,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    map_from_arrays,
    median,
    pmod,
    regr_slope,
    row_number,
    sin,
    size,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
)

from harvane.functions.columns import (
    array_count,
    array_sum,
    clamp,
    int_div,
    make_struct,
)
from harvane.functions.times import DAY, HOUR, as_utc, period_index, utc_date
from harvane.operators.keyed import join_aggregates
from harvane.operators.percentiles import exact_median
from harvane.operators.regression import fit_least_squares
from harvane.plans.analysis.captures import get_valid_runs, third_party_count
from harvane.plans.history.runtimes import filter_timed_runs
from harvane.schemas import RUN_TIME, RUNTIME, STATISTICS_KEY

# A testcase's level is assumed constant over this many hours, counting only hours with runs.
HOURS_PER_LEVEL = 24

# One fitting pass per limit. Log runtime residuals are clipped to it to downweight outliers.
RESIDUAL_LIMITS = (0.5, 0.25, 0.2)

BYTES_PER_MEGABYTE = 1_000_000


def fit_runtime_trend(
    statistics: DataFrame, min_runs: int = 10, min_days: int = 3
) -> DataFrame:
    """Fit a least-squares regression of log runtime on time for each testcase.

    `daily_factor` is the daily runtime multiplier; a value above 1 indicates a slowdown.
    """
    epoch_days = unix_micros(RUN_TIME) / (DAY * 10**6)
    log_runtime = log(RUNTIME)
    slope = regr_slope(log_runtime, epoch_days)
    last_fitted_value = avg(log_runtime) + slope * (F.max(epoch_days) - avg(epoch_days))
    return (
        statistics.filter(col(RUNTIME) > 0)
        .groupBy("testcase_id")
        .agg(
            count("*").alias("fitted_runs"),
            exp(slope).alias("daily_factor"),
            exp(last_fitted_value).alias("fitted_last_ms"),
            count_distinct(period_index(RUN_TIME, DAY)).alias("days"),
        )
        .filter((col("fitted_runs") >= min_runs) & (col("days") >= min_days))
        .drop("days")
    )


def forecast_runtimes(
    statistics: DataFrame, split_at: datetime, min_runs: int = 20
) -> DataFrame:
    """Train on runs before `split_at` and forecast later runtimes from their timestamps alone.

    Log runtime is modelled as the testcase's latest level plus daily seasonality and a weekend
    effect. `baseline_ms`, the testcase's training median, is the naive forecast to compare with.
    """
    runs = filter_timed_runs(statistics).select(*STATISTICS_KEY, RUNTIME)
    is_train = col(RUN_TIME) < lit(as_utc(split_at))
    baselines = exact_median(
        runs.filter(is_train), ["testcase_id"], RUNTIME, "baseline_ms", "runs"
    )
    models = baselines.filter(col("runs") >= min_runs).join(
        _fit_seasonality(runs.filter(is_train)), "testcase_id"
    )
    seasonality = sum(
        col(weight) * term for weight, term in _seasonal_terms(col(RUN_TIME)).items()
    )
    forecast = greatest(expm1(col("level") + seasonality), lit(0.0))
    return join_aggregates(runs.filter(~is_train), models, ["testcase_id"]).select(
        *runs.columns, "baseline_ms", forecast.alias("forecast_ms")
    )


def fit_cost_model(testresults: DataFrame) -> DataFrame:
    """Estimate the milliseconds added per page, request and megabyte by ordinary least squares.

    The coefficients are null if there is no unique solution.
    """
    requests = col("requests")
    terms = {
        "intercept": lit(1),
        "pages": size(array_distinct(array_compact(requests["pageref"]))),
        "third_party_requests": third_party_count(requests),
        "other_requests": size(requests) - third_party_count(requests),
        "megabytes": array_sum(requests, lambda request: request["body_bytes"]),
        "unanswered_requests": array_count(
            requests, lambda request: request["status"] == 0
        ),
    }
    runs = get_valid_runs(testresults, "pageref", "host", "body_bytes", "status")
    weights, fitted_runs = fit_least_squares(
        runs.filter(size(requests) > 0).withColumns(terms), list(terms), RUNTIME
    )
    if weights:
        # Sizes were fitted in whole bytes to keep the sums exact.
        weights["megabytes"] *= BYTES_PER_MEGABYTE
    coefficients = lit([float(weights[term]) if weights else None for term in terms])
    coefficient_map = map_from_arrays(
        lit(list(terms)), coefficients.cast("array<double>")
    )
    return testresults.sparkSession.range(1, numPartitions=1).select(
        explode(coefficient_map).alias("term", "coefficient"),
        lit(fitted_runs).cast("long").alias("fitted_runs"),
    )


def _seasonal_terms(timestamp: Column) -> dict[str, Column]:
    """Return the seasonal terms, keyed by weight column name. Each has zero mean over a week."""
    angle = pmod(unix_seconds(timestamp), DAY) * (2 * math.pi / DAY)
    is_weekend = weekday(utc_date(timestamp)) >= 5
    return {
        "daily_cos": cos(angle),
        "daily_sin": sin(angle),
        "weekend": is_weekend.cast("double") - 2 / 7,
    }


def _fit_seasonality(runs: DataFrame) -> DataFrame:
    """Estimate each testcase's seasonal weights and latest `level` by backfitting.

    Runs are first aggregated to hourly medians, so even the busiest testcase has one row per hour.
    The weights and the levels, which absorb drift and step changes, are then estimated alternately.
    """
    testcase_window = Window.partitionBy("testcase_id")
    terms = _seasonal_terms(timestamp_seconds(col("hour") * HOUR + HOUR // 2))
    recency_rank = row_number().over(testcase_window.orderBy(desc("hour"))) - 1
    hourly = (
        runs.groupBy("testcase_id", period_index(RUN_TIME, HOUR).alias("hour"))
        .agg(log1p(median(RUNTIME)).alias("adjusted"))
        .withColumns(
            {
                "stretch": int_div(recency_rank, HOURS_PER_LEVEL),
                **{f"{weight}_term": term for weight, term in terms.items()},
                **dict.fromkeys(terms, lit(0.0)),
            }
        )
    )

    # Sum in a fixed order to keep floating-point results deterministic.
    full_window = testcase_window.orderBy("stretch", "hour").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    level = median("adjusted").over(Window.partitionBy("testcase_id", "stretch"))

    def compute_update(weight: str) -> Column:
        """Return the weight update. The +1 ridge penalty shrinks it towards 0 when data is sparse."""
        term = col(f"{weight}_term")
        denominator = F.sum(term * term).over(full_window) + 1
        return F.sum(col("residual") * term).over(full_window) / denominator

    step = col("step")
    seasonal_delta = sum(step[weight] * col(f"{weight}_term") for weight in terms)
    for limit in RESIDUAL_LIMITS:
        hourly = (
            hourly.withColumn("residual", clamp(col("adjusted") - level, limit))
            .withColumn(
                "step",
                make_struct(**{weight: compute_update(weight) for weight in terms}),
            )
            .withColumns({weight: col(weight) + step[weight] for weight in terms})
            .withColumn("adjusted", col("adjusted") - seasonal_delta)
        )
    latest_segment = hourly.filter(col("stretch") == 0)
    return latest_segment.groupBy("testcase_id", *terms).agg(
        median("adjusted").alias("level")
    )

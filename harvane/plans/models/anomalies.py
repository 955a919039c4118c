"""Anomaly scores for runs that deviate from their testcase's baseline request waterfall."""

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    log1p,
    nullif,
    sort_array,
    struct,
    substring_index,
    transform,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from harvane.functions.columns import at_least_zero, bind_once, make_struct, sum_or_zero
from harvane.functions.http import endpoint_of
from harvane.operators.keyed import join_aggregates
from harvane.plans.analysis.captures import RUN_COLUMNS, get_valid_runs
from harvane.sources.scratch import materialize

# Presence aspects are binary features of a run; measured aspects are numeric values per request.
PRESENCE_ASPECTS = ("hosts", "order")
MEASURED_ASPECTS = ("sizes", "timing")

# Lower bound on the standard deviation of log sizes and log durations (about 20%).
MIN_STDDEV = 0.2

# The root mean square z-score at which a measured aspect scores 0.5.
HALF_SATURATION_Z_SCORE = 3


def compute_anomaly_scores(testresults: DataFrame) -> DataFrame:
    """Score each valid run from 0 to 1 by its deviation from the testcase's other runs.

    - `hosts_score`, `order_score`: the weighted Jaccard distance between the run's hosts, or its
      host transitions in first-contact order, and their frequencies in the other runs.
    - `sizes_score`, `timing_score`: based on the z-scores of each request's log bytes or log
      duration relative to the other requests to the same endpoint. Responses without a body,
      such as cache hits, are excluded from the size score.

    `anomaly_score` combines the four as independent probabilities, and `main_aspect` names the
    highest-scoring aspect. A testcase's only run has `baseline_runs` 0 and scores 0.
    """
    runs = get_valid_runs(testresults, "url", "body_bytes")
    observations = materialize(
        runs.select(*RUN_COLUMNS, inline(_build_observations(col("requests"))))
    )
    feature_keys = ["testcase_id", "aspect", "feature"]
    baselines = observations.groupBy(*feature_keys).agg(
        count("*").alias("seen"),
        *(
            _baseline_stats(aspect).alias(f"{aspect}_norm")
            for aspect in MEASURED_ASPECTS
        ),
    )
    totals = observations.groupBy("testcase_id").agg(
        (count_if(_is_aspect("run")) - 1).alias("baseline_runs"),
        *(
            count_if(_is_aspect(aspect)).alias(f"{aspect}_in_all")
            for aspect in PRESENCE_ASPECTS
        ),
    )
    per_run = (
        join_aggregates(observations, baselines, feature_keys)
        .groupBy(*RUN_COLUMNS)
        .agg(
            *(
                count_if(_is_aspect(aspect)).alias(f"{aspect}_here")
                for aspect in PRESENCE_ASPECTS
            ),
            *(
                sum_or_zero(when(_is_aspect(aspect), col("seen") - 1)).alias(
                    f"{aspect}_shared"
                )
                for aspect in PRESENCE_ASPECTS
            ),
            *(
                avg(_squared_z_score(aspect)).alias(aspect)
                for aspect in MEASURED_ASPECTS
            ),
        )
    )

    scores = {aspect: _jaccard_distance(aspect) for aspect in PRESENCE_ASPECTS}
    scores |= {aspect: _normalize_score(col(aspect)) for aspect in MEASURED_ASPECTS}
    scores = {aspect: F.round(zeroifnull(score), 6) for aspect, score in scores.items()}
    top_aspect = greatest(
        *(
            make_struct(score=score, aspect=lit(aspect))
            for aspect, score in scores.items()
        )
    )
    return join_aggregates(per_run, totals, ["testcase_id"]).select(
        *RUN_COLUMNS,
        "baseline_runs",
        *(score.alias(f"{aspect}_score") for aspect, score in scores.items()),
        F.round(1 - prod(1 - score for score in scores.values()), 6).alias(
            "anomaly_score"
        ),
        when(top_aspect["score"] > 0, top_aspect["aspect"]).alias("main_aspect"),
    )


def _build_observations(requests: Column) -> Column:
    """Build `(aspect, feature, sizes, timing)` structs for a run, its hosts, transitions and requests."""

    def make_observation(
        aspect: str, *feature_parts: Column, **measurements: Column
    ) -> Column:
        log_values = (
            log1p(measurements.get(name, lit(None).cast("long"))).alias(name)
            for name in MEASURED_ASPECTS
        )
        return struct(
            lit(aspect).alias("aspect"),
            xxhash64(*feature_parts).alias("feature"),
            *log_values,
        )

    def parse_request(request: Column) -> Column:
        return make_struct(
            start_ms=request["start_ms"],
            endpoint=endpoint_of(request["url"]),
            size=nullif(request["body_bytes"], lit(0)),
            duration=at_least_zero(request["duration_ms"]),
        )

    def observe_request(request: Column) -> Column:
        return make_observation(
            "request",
            request["endpoint"],
            sizes=request["size"],
            timing=request["duration"],
        )

    def observe_hosts(hosts: Column) -> Column:
        return concat(
            transform(hosts, lambda host: make_observation("hosts", host)),
            transform(
                hosts,
                lambda host, i: make_observation("order", get(hosts, i - 1), host),
            ),
        )

    def observe_run(sorted_requests: Column) -> Column:
        hosts = transform(
            sorted_requests,
            lambda request: substring_index(request["endpoint"], "/", 1),
        )
        return concat(
            array(make_observation("run", lit(0))),
            bind_once(array_distinct(hosts), observe_hosts),
            transform(sorted_requests, observe_request),
        )

    parsed_requests = F.filter(
        transform(requests, parse_request),
        lambda request: request["endpoint"].isNotNull(),
    )
    return bind_once(sort_array(parsed_requests), observe_run)


def _is_aspect(aspect: str) -> Column:
    return col("aspect") == aspect


def _baseline_stats(aspect: str) -> Column:
    return make_struct(count=count(aspect), mean=avg(aspect), variance=var_pop(aspect))


def _squared_z_score(aspect: str) -> Column:
    """Return a request's squared z-score against a leave-one-out baseline."""
    baseline = col(f"{aspect}_norm")
    other_count = nullif(baseline["count"] - 1, lit(0))
    correction = baseline["count"] / other_count
    deviation = col(aspect) - baseline["mean"]
    variance = correction * (baseline["variance"] - deviation**2 / other_count)
    return (correction * deviation) ** 2 / greatest(variance, lit(MIN_STDDEV**2))


def _normalize_score(mean_square: Column) -> Column:
    """Map a mean squared z-score to a value between 0 and 1."""
    return mean_square / (mean_square + HALF_SATURATION_Z_SCORE**2)


def _jaccard_distance(aspect: str) -> Column:
    """Return 1 - intersection / union, with both sizes summed over the testcase's other runs."""
    run_count = col(f"{aspect}_here")
    intersection = col(f"{aspect}_shared")
    other_count = col(f"{aspect}_in_all") - run_count
    return 1 - try_divide(
        intersection, run_count * col("baseline_runs") + other_count - intersection
    )

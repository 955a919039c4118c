"""Extract the data to retain before staging is purged: parsed requests and sampled captures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from harvane.operators.keyed import top_n_by_key
from harvane.plans.analysis.captures import (
    RUN_COLUMNS,
    explode_requests,
    parse_captures,
)
from harvane.plans.analysis.statistics import with_day_bucket
from harvane.sources.scratch import materialize


def extract_har_entries(testresults: DataFrame) -> DataFrame:
    """Return one typed row per request of every valid run."""
    fields = ("pageref", "method", "url", "host", "status", "body_bytes", "media_type")
    return with_day_bucket(explode_requests(testresults, *fields)).select(
        "testresult_id",
        "entry_no",
        "testcase_id",
        "day_bucket",
        "pageref",
        "method",
        "url",
        "host",
        "status",
        "start_ms",
        (col("start_ms") + col("duration_ms")).alias("end_ms"),
        "body_bytes",
        "media_type",
    )


def sample_captures(
    testresults: DataFrame, per_stratum: int = 3, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of valid runs with full captures, stratified by testcase and day.

    Runs are ranked by a hash of their id, so the sample does not depend on row order. `weight` is
    the number of runs that each sampled run represents. Sampling uses ids only. Each task that
    scans captures then emits only the top-ranked rows per stratum.
    """
    stratum_keys = ["testcase_id", "day_bucket"]
    sort_key = struct(
        xxhash64("testresult_id", lit(seed)).alias("draw"), "testresult_id"
    )
    candidates = with_day_bucket(
        testresults.select(*RUN_COLUMNS, "har", sort_key.alias("ticket"))
    )
    runs = materialize(
        parse_captures(candidates).select(*stratum_keys, "ticket", "reject_reason")
    )
    valid_runs = runs.filter(isnull("reject_reason"))
    sampled_ids = materialize(
        top_n_by_key(valid_runs, stratum_keys, ["ticket"], per_stratum)
        .groupBy(*stratum_keys)
        .agg(
            sort_array(collect_list("ticket.testresult_id")).alias("drawn"),
            F.max("ticket").alias("last_ticket"),
        )
        .join(
            valid_runs.groupBy(*stratum_keys).agg(count("*").alias("stratum_runs")),
            stratum_keys,
        )
    )
    # The second scan skips parsing, so its top-N limit must also cover invalid runs in the cutoff.
    within_cutoff = runs.join(sampled_ids, stratum_keys).filter(
        col("ticket") <= col("last_ticket")
    )
    limit = (
        within_cutoff.groupBy(*stratum_keys).count().agg(F.max("count")).first()[0] or 1
    )
    top_candidates = top_n_by_key(
        candidates.dropna(subset=stratum_keys), stratum_keys, ["ticket"], limit
    )
    return (
        top_candidates.join(sampled_ids, stratum_keys)
        .select(
            *stratum_keys,
            array_position("drawn", col("testresult_id"))
            .cast("int")
            .alias("sample_no"),
            "testresult_id",
            "stratum_runs",
            (col("stratum_runs") / size("drawn")).alias("weight"),
            "datetime_run",
            "har",
        )
        .filter(col("sample_no") > 0)
    )

"""Root cause analysis: diagnose incidents and group those with a common cause."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_min,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from harvane.functions.columns import make_struct
from harvane.functions.http import domain_of, host_of, is_server_failure
from harvane.functions.times import HOUR, period_index
from harvane.operators.keyed import top_n_by_key, join_aggregates
from harvane.operators.timeline import sessionize
from harvane.plans.analysis.captures import (
    request_domains,
    first_party_domain,
    get_valid_runs,
)
from harvane.plans.reliability.outcomes import (
    OUTCOME_TIMELINE,
    PASSING_EXIT_CODE,
    get_latest_outcomes,
    verdict_changes,
)
from harvane.sources.scratch import materialize

# Error message patterns per cause, matched against any line of browser or automation tool output.
MESSAGE_PATTERNS = {
    "own_site": r"(?i)could not open|answered with status|connection.(refused|reset)"
    r"|name.not.resolved|bad gateway|service unavailable|internal server error",
    "third_party": r"(?i)script .* never became ready|failed to load (script|resource)",
    "test_script": r"(?i)nothing matches|wanted .* but saw|no.?such.?element|stale.?element"
    r"|unable to locate|assertion.?(error|failed)|fehlt",
    "browser": r"(?i)(browser|renderer|tab) .*(went away|crashed|disconnected)"
    r"|invalid session id|session not created",
}
CAUSES = tuple(MESSAGE_PATTERNS)

# Exit codes of a process that was aborted, killed or crashed, and of one that timed out.
CRASH_EXIT_CODES = ("134", "137", "139")
TIMEOUT_EXIT_CODE = "124"

# Vote weight per evidence type. Server errors also occur in passing runs, so they weigh less
# than the failure's own error message.
STATED = 8
SHARED = 6
CAPTURED = 4
COUNTED = 2
PRESUMED = 1

# Every failed run also casts this many votes for no cause, so weak evidence gives low confidence.
UNEXPLAINED_VOTES = 2

# A signal is shared in an hour if the number of failing testcases with it exceeds a noise floor
# plus a multiple of its hourly baseline. The baseline is averaged over at least a week.
_BY_CHANCE = 2
_TIMES_USUAL = 3
_MIN_BASELINE_HOURS = 168


def find_root_causes(
    reports: DataFrame, testresults: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Return one row per group of concurrent incidents with the same likely cause and suspect.

    Each failed run votes for causes based on its full output, exit code, capture and stored 5xx
    count. Correlated failures add votes: for a failing third party shared by unusually many failed
    testcases, or else for the single site or the browsers behind an unusually common output.

    Each incident is assigned the cause with the most votes. The `suspect` is the third-party domain
    or script, the monitored site, or the browser fleet. An incident joins a group if it starts
    by the end of the clock hour after the group's latest failure. `confidence` is the share of
    the group's votes that went to its cause. Every incident is in exactly one group.
    """
    incidents = materialize(diagnose_incidents(reports, testresults, statistics))
    cause_keys = ["likely_cause", "suspect"]
    incidents_with_hour = incidents.withColumn("hour", period_index("started_at", HOUR))
    cause_window = Window.partitionBy(*cause_keys).orderBy("hour")
    prev_end_hour = F.max("last_hour").over(
        cause_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_group_start = prev_end_hour.isNull() | (col("hour") > prev_end_hour + 1)
    groups = (
        incidents_with_hour.groupBy(*cause_keys, "hour")
        .agg(F.max(period_index("last_failed_at", HOUR)).alias("last_hour"))
        .withColumn("opening", when(is_group_start, col("hour")))
        .select(
            *cause_keys, "hour", F.max("opening").over(cause_window).alias("group_hour")
        )
    )
    return (
        incidents_with_hour.join(groups, [*cause_keys, "hour"])
        .groupBy(*cause_keys, "group_hour")
        .agg(
            F.min(struct("started_at", "first_testresult_id")).alias("opener"),
            F.max("last_failed_at").alias("last_failed_at"),
            count_distinct("testcase_id").alias("testcases"),
            count("*").alias("incidents"),
            F.sum("failed_runs").alias("failed_runs"),
            (F.sum("cause_votes") / F.sum("all_votes")).alias("confidence"),
        )
        .select(
            "opener.first_testresult_id",
            *cause_keys,
            "opener.started_at",
            "last_failed_at",
            "testcases",
            "incidents",
            "failed_runs",
            "confidence",
        )
    )


def diagnose_incidents(
    reports: DataFrame, testresults: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Return one row per failure streak, with its likely cause, suspect and vote counts."""
    capture_errors = materialize(_extract_capture_errors(testresults))
    sites = top_n_by_key(
        capture_errors.filter(isnotnull("site")).groupBy("testcase_id", "site").count(),
        ["testcase_id"],
        [desc("count"), "site"],
        1,
    ).select("testcase_id", "site")
    ids_with_5xx = (
        statistics.filter(col("number_of_500") > 0).select("testresult_id").distinct()
    )
    runs = materialize(
        get_latest_outcomes(reports.withColumn("said", _parse_failure_output())).select(
            "testresult_id",
            "testcase_id",
            "datetime_run",
            "exit_code",
            "failed",
            "said",
        )
    )
    failures = join_aggregates(
        runs.filter("failed"), sites, ["testcase_id"], "left"
    ).join(
        capture_errors.select("testresult_id", "troubled_third_parties"),
        "testresult_id",
        "left",
    )
    evidence = (
        runs.join(
            capture_errors.select("testresult_id", "site_troubled"),
            "testresult_id",
            "left",
        )
        .join(ids_with_5xx.withColumn("met_5xx", lit(True)), "testresult_id", "left")
        .join(_correlate_failures(failures), "testresult_id", "left")
    )
    measures = {cause: (F.sum, votes) for cause, votes in _cause_votes().items()}
    measures |= {
        name: (F.min, f"said.{name}") for name in ("named_site", "named_script")
    }
    measures |= {"troubled": (F.max, "troubled")}
    incidents = sessionize(
        evidence, OUTCOME_TIMELINE, verdict_changes, ["failed"], measures
    )

    top_cause = greatest(
        *(make_struct(votes=cause, cause=lit(cause)) for cause in CAUSES)
    )
    suspect = (
        when(top_cause["cause"] == "browser", "browser fleet")
        .when(
            top_cause["cause"] == "third_party",
            coalesce("troubled.domain", "named_script"),
        )
        .otherwise(coalesce("site", "named_site"))
    )
    return join_aggregates(
        incidents.filter("first.failed"), sites, ["testcase_id"], "left"
    ).select(
        col("first.testresult_id").alias("first_testresult_id"),
        "testcase_id",
        col("first.datetime_run").alias("started_at"),
        col("last.datetime_run").alias("last_failed_at"),
        col("length").alias("failed_runs"),
        top_cause["cause"].alias("likely_cause"),
        coalesce(suspect, concat(lit("testcase "), "testcase_id")).alias("suspect"),
        top_cause["votes"].alias("cause_votes"),
        sum(map(col, CAUSES), UNEXPLAINED_VOTES * col("length")).alias("all_votes"),
    )


def _extract_capture_errors(testresults: DataFrame) -> DataFrame:
    """Return each valid run's site, whether it had server failures, and the third parties that did."""
    failed_requests = F.filter(
        "requests", lambda request: is_server_failure(request["status"])
    )
    return (
        get_valid_runs(testresults, "host", "status")
        .withColumn("site", first_party_domain(col("requests")))
        .withColumn("troubled", request_domains(failed_requests))
        .select(
            "testresult_id",
            "testcase_id",
            "site",
            array_contains("troubled", col("site")).alias("site_troubled"),
            array_except("troubled", array("site")).alias("troubled_third_parties"),
        )
    )


def _parse_failure_output() -> Column:
    """Parse a failed report's full output into matched causes, named suspects and a fingerprint."""
    output = coalesce("output_text", lit(""))

    def extract_quoted(cause: str) -> Column:
        lines = F.filter(
            split(output, "\n"), lambda line: line.rlike(MESSAGE_PATTERNS[cause])
        )
        return regexp_extract_all(array_join(lines, "\n"), lit(r'"([^"\n]++)"'))

    def extract_domain(url: Column) -> Column:
        return domain_of(host_of(url))

    scripts = transform(
        extract_quoted("third_party"), lambda name: coalesce(extract_domain(name), name)
    )
    masked = regexp_replace(output, r'"[^"\n]*+"|[0-9]++', "#")
    parsed_output = make_struct(
        **{cause: output.rlike(pattern) for cause, pattern in MESSAGE_PATTERNS.items()},
        named_site=array_min(transform(extract_quoted("own_site"), extract_domain)),
        named_script=array_min(scripts),
        shape=F.hex(xxhash64("exit_code", array_distinct(split(masked, "\n")))),
    )
    return when(col("exit_code") != PASSING_EXIT_CODE, parsed_output)


def _correlate_failures(failures: DataFrame) -> DataFrame:
    """Find the signals that each failed run shares with other failures in the same hour.

    A run's signals are the fingerprint of its exit code and output, and each failing third party.
    `troubled` holds the third party that affects the most failing testcases.
    """
    fingerprint = array(make_struct(is_domain=lit(False), clue="said.shape"))
    domains = transform(
        coalesce("troubled_third_parties", array()),
        lambda domain: make_struct(is_domain=lit(True), clue=domain),
    )
    signals = materialize(
        failures.select(
            "testresult_id",
            "testcase_id",
            coalesce("site", "testcase_id").alias("site"),
            period_index("datetime_run", HOUR).alias("hour"),
            inline(concat(fingerprint, domains)),
        )
    )
    signal_keys = ["is_domain", "clue"]
    testcases = col("testcases")
    is_domain = col("is_domain")
    signal_window = Window.partitionBy(*signal_keys)
    span_hours = F.max("hour").over(signal_window) - F.min("hour").over(signal_window)
    baseline = (F.sum(testcases).over(signal_window) - testcases) / greatest(
        span_hours, lit(_MIN_BASELINE_HOURS)
    )
    hourly = (
        signals.groupBy(*signal_keys, "hour")
        .agg(
            count_distinct("testcase_id").alias("testcases"),
            (F.min("site") == F.max("site")).alias("one_site"),
        )
        .withColumn("is_shared", testcases > _BY_CHANCE + _TIMES_USUAL * baseline)
    )
    is_shared_output = col("is_shared") & ~is_domain
    sort_key = make_struct(is_shared="is_shared", testcases=testcases, domain="clue")
    return (
        join_aggregates(signals, hourly, [*signal_keys, "hour"])
        .groupBy("testresult_id")
        .agg(
            F.max(when(is_domain, sort_key)).alias("troubled"),
            bool_or(is_shared_output & col("one_site")).alias("shared_on_site"),
            bool_or(is_shared_output & ~col("one_site")).alias("shared_across_sites"),
        )
    )


def _cause_votes() -> dict[str, Column]:
    """Return a failed run's weighted votes per cause. Every run casts at least one vote."""
    parsed_output = col("said")
    timed_out = col("exit_code") == TIMEOUT_EXIT_CODE
    crashed = col("exit_code").isin(*CRASH_EXIT_CODES)
    third_party_failed = isnotnull("troubled")
    third_party_shared = col("troubled.is_shared").eqNullSafe(True)
    has_third_party_evidence = parsed_output["third_party"] | third_party_failed
    matches_any_cause = greatest(*(parsed_output[cause] for cause in CAUSES))
    has_5xx = col("met_5xx")
    is_cross_site = col("shared_across_sites")
    rules_by_cause = {
        "own_site": [
            (parsed_output["own_site"], STATED),
            (col("shared_on_site") & ~third_party_shared & ~matches_any_cause, SHARED),
            (col("site_troubled"), CAPTURED),
            (has_5xx & ~has_third_party_evidence, COUNTED),
            (timed_out, PRESUMED),
        ],
        "third_party": [
            (parsed_output["third_party"], STATED),
            (
                third_party_shared | (is_cross_site & parsed_output["third_party"]),
                SHARED,
            ),
            (third_party_failed, CAPTURED),
            (has_5xx & has_third_party_evidence, COUNTED),
        ],
        "test_script": [
            (parsed_output["test_script"], STATED),
            (~timed_out & ~crashed, PRESUMED),
        ],
        "browser": [
            (parsed_output["browser"] | crashed, STATED),
            (
                is_cross_site
                & ~third_party_shared
                & (parsed_output["browser"] | ~matches_any_cause),
                SHARED,
            ),
        ],
    }
    return {
        cause: sum(when(condition, weight).otherwise(0) for condition, weight in rules)
        for cause, rules in rules_by_cause.items()
    }

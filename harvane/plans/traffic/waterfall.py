"""Waterfall timing analysis of the requests within a run.

A run's requests are stored in a single array, so the sweep-line and chain traversals here sort and
aggregate that array within each row. They take O(n log n) for n requests and need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    element_at,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from harvane.functions.columns import (
    at_least_zero,
    bind_once,
    null_if_negative,
    make_struct,
    sum_or_zero,
)
from harvane.functions.http import host_of, in_status_class
from harvane.operators.keyed import with_column_no_pushdown
from harvane.plans.analysis.captures import (
    PHASES,
    explode_requests,
    end_of,
    get_valid_runs,
    request_span_ms,
)


def compute_phase_breakdown(testresults: DataFrame) -> DataFrame:
    """Break down each testcase's request time by the six request phases.

    Missing or negative phase timings are excluded from both the `measured` count and the totals.
    """
    phase_totals = (
        explode_requests(testresults, *PHASES)
        .groupBy("testcase_id")
        .agg(
            *(
                struct(
                    lit(phase).alias("phase"),
                    count(null_if_negative(phase)).alias("measured"),
                    sum_or_zero(null_if_negative(phase)).alias("total_ms"),
                ).alias(phase)
                for phase in PHASES
            )
        )
    )
    all_phases_ms = sum(col(phase)["total_ms"] for phase in PHASES)
    return (
        phase_totals.select(
            "testcase_id", inline(array(*PHASES)), all_phases_ms.alias("all_ms")
        )
        .withColumn("avg_ms", try_divide("total_ms", "measured"))
        .withColumn("time_share", try_divide("total_ms", "all_ms"))
        .drop("all_ms")
    )


def compute_busy_time(testresults: DataFrame) -> DataFrame:
    """Compute each run's busy time, idle time and peak request concurrency.

    High idle time points to a slow script or slow page code rather than the network. Only requests
    with a positive duration are included, and overlapping intervals are counted once.
    """

    def build_events(timestamps: Column, delta: int) -> Column:
        return transform(timestamps, lambda ts: make_struct(at=ts, change=lit(delta)))

    def apply_event(state: Column, event: Column) -> Column:
        idle_ms = when(state["in_flight"] == 0, event["at"] - state["at"])
        in_flight = state["in_flight"] + event["change"]
        return make_struct(
            at=event["at"],
            in_flight=in_flight,
            peak=greatest(state["peak"], in_flight),
            idle=state["idle"] + zeroifnull(idle_ms),
            longest_idle=greatest(state["longest_idle"], idle_ms),
        )

    requests = col("lasting")
    # End events sort before start events at the same timestamp, so adjacent requests do not overlap.
    sorted_events = sort_array(
        concat(
            build_events(requests["start_ms"], 1),
            build_events(transform(requests, end_of), -1),
        )
    )
    initial_state = make_struct(
        at=_long_literal(None),
        in_flight=lit(0),
        peak=lit(0),
        idle=_long_literal(0),
        longest_idle=_long_literal(0),
    )
    runs = _with_positive_duration_requests(testresults)
    runs_with_state = with_column_no_pushdown(
        runs, "end", aggregate(sorted_events, initial_state, apply_event)
    )
    return runs_with_state.withColumn("span_ms", request_span_ms(requests)).select(
        "testresult_id",
        "span_ms",
        (col("span_ms") - col("end.idle")).alias("busy_ms"),
        col("end.idle").alias("idle_ms"),
        col("end.longest_idle").alias("longest_idle_ms"),
        col("end.peak").alias("peak_parallel"),
    )


def find_critical_path(testresults: DataFrame) -> DataFrame:
    """Find the request chain that determined each run's duration, and its slowest request.

    The path starts at the request that ends last and repeatedly steps back to the one that ended
    last before the current one began. Ties go to the lowest `entry_no`. With requests sorted by end
    time descending, each step is the next non-overlapping request, so one pass finds the whole path.
    """

    def with_end_sort_key(request: Column) -> Column:
        return make_struct(
            order=-end_of(request), entry_no=request["entry_no"], request=request
        )

    def extend_path(path: Column, candidate: Column) -> Column:
        request = candidate["request"]
        duration_sort_key = make_struct(
            order=-request["duration_ms"], entry_no=request["entry_no"]
        )
        extended_path = make_struct(
            start=request["start_ms"],
            end=coalesce(path["end"], end_of(request)),
            requests=path["requests"] + 1,
            total=path["total"] + request["duration_ms"],
            slowest=least(path["slowest"], duration_sort_key),
        )
        return when(end_of(request) > path["start"], path).otherwise(extended_path)

    empty_path = make_struct(
        start=_long_literal(None),
        end=_long_literal(None),
        requests=lit(0),
        total=_long_literal(0),
        slowest=make_struct(order=lit(0), entry_no=lit(0)),
    )
    critical_path = aggregate(
        sort_array(transform("lasting", with_end_sort_key)), empty_path, extend_path
    )
    slowest = element_at("requests", col("path.slowest.entry_no"))
    return with_column_no_pushdown(
        _with_positive_duration_requests(testresults, "url"), "path", critical_path
    ).select(
        "testresult_id",
        col("path.requests").alias("path_requests"),
        col("path.total").alias("path_ms"),
        (col("path.end") - col("path.start") - col("path.total")).alias("gap_ms"),
        slowest["entry_no"].alias("slowest_entry_no"),
        host_of(slowest["url"]).alias("slowest_host"),
        slowest["duration_ms"].alias("slowest_ms"),
    )


def resolve_redirect_chains(testresults: DataFrame) -> DataFrame:
    """Resolve each redirect chain in a run to its final request, hop count and total duration.

    A redirect's successor is the run's next request for its exact target URL. A chain starts at a
    redirect with no predecessor, and is `unresolved` if its last request is also a redirect.
    """

    def get_request(entry_no: Column) -> Column:
        return element_at("requests", entry_no)

    def summarize_chain(first_entry_no: Column, jump: Column) -> Column:
        last_request = get_request(jump["to"])
        return make_struct(
            first_entry_no=first_entry_no,
            last_entry_no=jump["to"],
            hops=jump["hops"],
            final_url=last_request["url"],
            final_status=last_request["status"],
            unresolved=_redirect_target(last_request).isNotNull(),
            total_ms=at_least_zero(get_request(first_entry_no)["duration_ms"])
            + jump["ms"],
        )

    def build_initial_jump(successor: Column, index: Column) -> Column:
        return make_struct(
            to=coalesce(successor, index + 1),
            hops=successor.isNotNull().cast("int"),
            ms=at_least_zero(get_request(successor)["duration_ms"]).cast("long"),
        )

    def build_chains(successors: Column) -> Column:
        heads = array_except("redirects", successors)
        return bind_once(
            _resolve_chain_ends(
                transform(successors, build_initial_jump), size("redirects")
            ),
            lambda jumps: transform(
                heads, lambda head: summarize_chain(head, element_at(jumps, head))
            ),
        )

    redirects = F.filter(
        "requests", lambda request: _redirect_target(request).isNotNull()
    )
    runs = get_valid_runs(testresults, "url", "status", "redirect_url")
    return (
        with_column_no_pushdown(runs, "redirects", redirects["entry_no"])
        .filter(size("redirects") > 0)
        .select(
            "testresult_id",
            inline(bind_once(_next_redirect_positions(col("requests")), build_chains)),
        )
    )


def _redirect_target(request: Column) -> Column:
    is_redirect = in_status_class(request["status"], 300) & (
        request["redirect_url"] != ""
    )
    return when(is_redirect, request["redirect_url"])


def _next_redirect_positions(requests: Column) -> Column:
    """Return, for each request, the position of the next request for its redirect target, or null.

    Visits (requested URLs) and redirect targets are sorted together by URL and position. The j-th
    target at index i is then preceded by i - j visits, so visit i - j is its only possible match.
    """

    def build_url_ref(request: Column, url: Column, is_target: bool) -> Column:
        return make_struct(
            url=url, entry_no=request["entry_no"], is_target=lit(is_target)
        )

    def find_successors(url_refs: Column, visits: Column) -> Column:
        target_indexes = transform(
            url_refs, lambda ref, index: when(ref["is_target"], index)
        )

        def find_successor(index: Column, targets_before: Column) -> Column:
            target = get(url_refs, index)
            visit = get(visits, index - targets_before)
            successor = when(visit["url"] == target["url"], visit["entry_no"])
            return make_struct(entry_no=target["entry_no"], to=successor)

        return sort_array(transform(array_compact(target_indexes), find_successor))[
            "to"
        ]

    def match_targets(url_refs: Column) -> Column:
        visits = F.filter(url_refs, lambda ref: ~ref["is_target"])
        return bind_once(
            visits, lambda bound_visits: find_successors(url_refs, bound_visits)
        )

    visit_refs = transform(
        requests, lambda request: build_url_ref(request, request["url"], False)
    )
    target_refs = transform(
        requests,
        lambda request: build_url_ref(request, _redirect_target(request), True),
    )
    return bind_once(sort_array(concat(visit_refs, target_refs)), match_targets)


def _resolve_chain_ends(jumps: Column, max_hops: Column) -> Column:
    """Extend each `(to, hops, ms)` jump to the end of its chain using pointer jumping.

    Each iteration composes every jump with the one at its destination, doubling the distance it
    covers. Chain ends point to themselves at zero cost.
    """

    def double_jumps(current_jumps: Column, _: Column) -> Column:
        def extend_jump(jump: Column) -> Column:
            next_jump = element_at(current_jumps, jump["to"])
            return make_struct(
                to=next_jump["to"],
                hops=jump["hops"] + next_jump["hops"],
                ms=jump["ms"] + next_jump["ms"],
            )

        return transform(current_jumps, extend_jump)

    iterations = array_repeat(lit(0), ceil(log2(max_hops)).cast("int"))
    return aggregate(iterations, jumps, double_jumps)


def _with_positive_duration_requests(testresults: DataFrame, *fields: str) -> DataFrame:
    """Return valid runs that have positive-duration requests, with those in the `lasting` column."""
    positive_duration_requests = F.filter(
        "requests", lambda request: request["duration_ms"] > 0
    )
    runs = with_column_no_pushdown(
        get_valid_runs(testresults, *fields), "lasting", positive_duration_requests
    )
    return runs.filter(size("lasting") > 0)


def _long_literal(value: int | None) -> Column:
    return lit(value).cast("long")

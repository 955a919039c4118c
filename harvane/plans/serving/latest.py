"""Single lookup of a testcase's statistics since a given time, ordered newest first."""

import re
from datetime import date, datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    from_json,
    greatest,
    least,
    lit,
    row_number,
    unix_date,
)

from harvane.functions.times import BOUND_PATTERN, HOUR, as_utc, period_index
from harvane.operators.keyed import top_n_by_key
from harvane.operators.timeline import Timeline, with_row_number
from harvane.schemas import METRICS, RUN_TIME

# Maximum lookback window, enforced regardless of the requested lower bound.
MAX_LOOKBACK_DAYS = 30
DEFAULT_SINCE = "1970-01-01 00:00:00+0000"

# Client-facing error message for an invalid lower bound; `%s` is the submitted value.
INVALID_BOUND_MESSAGE = (
    "Invalid minTestresultDatetimeRun format. You provided '%s', "
    "use yyyy-MM-dd HH:mm:ssZ (e.g. 2016-01-02 03:04:05+0600)"
)

RESULT_COLUMNS = ("testresult_id", RUN_TIME, *METRICS)


def latest_statistics(
    statistics: DataFrame,
    testcase_id: str,
    as_of: datetime,
    since: str = DEFAULT_SINCE,
    max_days: int = MAX_LOOKBACK_DAYS,
) -> DataFrame:
    """Return a testcase's rows from `since` through the end of `as_of`'s day, newest first.

    The lower bound is inclusive and clamped to at most `max_days` before `as_of`. The result is
    empty for an unknown testcase or a bound after that day. A malformed `since` raises ValueError.
    """
    lower_bound = compute_lower_bound(as_of, since, max_days)
    filtered = filter_since(scan_days(statistics, lower_bound, as_of), lower_bound)
    filtered = filtered.filter(col("testcase_id") == testcase_id)
    ranked = _rank_with_hourly_offsets(
        filtered, as_utc(as_of).date(), len(days_between(lower_bound, as_of))
    )
    return (
        fill_missing_metrics(ranked).select("row_no", *RESULT_COLUMNS).orderBy("row_no")
    )


def compute_lower_bound(
    as_of: datetime, since: str = DEFAULT_SINCE, max_days: int = MAX_LOOKBACK_DAYS
) -> datetime:
    """Return the earliest run time that a lookup includes, in UTC."""
    as_of = as_utc(as_of)
    # All bounds after `as_of`'s day are equivalent, so cap them to avoid overflow on UTC conversion.
    requested_bound = min(parse_timestamp(since), as_of + timedelta(days=1))
    return as_utc(max(requested_bound, as_of - timedelta(days=max_days)))


def parse_timestamp(text: str) -> datetime:
    """Parse `yyyy-MM-dd HH:mm:ss+HHMM` with the same validation rules as batch lookups."""
    try:
        if re.match(BOUND_PATTERN.replace(r"\z", r"\Z"), text, re.ASCII):
            timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S%z")
            if abs(timestamp.utcoffset()) <= timedelta(hours=18):
                return timestamp
    except ValueError as exc:
        raise ValueError(INVALID_BOUND_MESSAGE % text) from exc
    raise ValueError(INVALID_BOUND_MESSAGE % text)


def days_between(start: datetime, end: datetime) -> list[str]:
    """Return the `day_bucket` values from the UTC date of `start` to that of `end`, inclusive."""
    ordinals = range(as_utc(start).toordinal(), as_utc(end).toordinal() + 1)
    return [date.fromordinal(ordinal).isoformat() for ordinal in ordinals]


def scan_days(statistics: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter to the UTC days from `start` through `end`, pruning all other partitions."""
    return statistics.filter(col("day_bucket").isin(days_between(start, end)))


def filter_by_testcase(statistics: DataFrame, testcase_id: str | None) -> DataFrame:
    """Filter to an exact match on `testcase_id`, or return all rows if it is None."""
    if testcase_id is None:
        return statistics
    return statistics.filter(col("testcase_id") == testcase_id)


def filter_since(statistics: DataFrame, since: datetime) -> DataFrame:
    """Filter to runs that started at or after `since`."""
    return statistics.filter(col(RUN_TIME) >= lit(as_utc(since)))


def rank_newest_first(statistics: DataFrame) -> DataFrame:
    """Add `row_no` per testcase, ordered by day bucket and then run time, both descending."""
    timeline = Timeline(
        ["testcase_id"], RUN_TIME, descending=True, sections=["day_bucket"]
    )
    return with_row_number(statistics, timeline, "row_no")


def fill_missing_metrics(statistics: DataFrame) -> DataFrame:
    """Replace null metrics with 0, the default in all lookup results."""
    return statistics.fillna(0, list(METRICS))


def get_last_n_runs(statistics: DataFrame, n: int = 10) -> DataFrame:
    """Return each testcase's latest `n` rows for its bar chart, with no lookback limit."""
    order_by = [desc(RUN_TIME), desc("day_bucket")]
    latest_runs = top_n_by_key(statistics, ["testcase_id"], order_by, n)
    return fill_missing_metrics(latest_runs).select(
        "testcase_id", "row_no", *RESULT_COLUMNS
    )


def find_busiest_testcase(statistics: DataFrame) -> str | None:
    """Return the testcase id with the most rows (lowest id on ties), or None for empty input."""
    counts = statistics.groupBy("testcase_id").count()
    top_row = counts.orderBy(desc("count"), "testcase_id").first()
    return top_row.testcase_id if top_row else None


def _rank_with_hourly_offsets(
    statistics: DataFrame, last_day: date, num_days: int
) -> DataFrame:
    """Like `rank_newest_first`, for one testcase and few enough days to inline hourly offsets."""
    day = col("day_bucket").try_cast("date")
    # Clamp rows stored under an adjacent day to the first or last hour of their bucket.
    hour = greatest(
        least(period_index(RUN_TIME, HOUR) - 24 * unix_date(day), lit(23)), lit(0)
    )
    with_slot = statistics.withColumn(
        "slot", (24 * datediff(lit(last_day), day) + 23 - hour).cast("int")
    )
    slot_counts = dict(with_slot.groupBy("slot").count().collect())
    cumulative_counts = accumulate(
        (slot_counts.get(slot, 0) for slot in range(24 * num_days)), initial=0
    )
    offsets = from_json(lit(str(list(cumulative_counts))), "ARRAY<BIGINT>")
    rank_in_slot = row_number().over(Window.partitionBy("slot").orderBy(desc(RUN_TIME)))
    return with_slot.withColumn("row_no", offsets[col("slot")] + rank_in_slot)

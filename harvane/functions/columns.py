"""Small general-purpose column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    octet_length,
    size,
    struct,
    substring,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, no matter how often `body` references it.

    The optimizer inlines an expression into the array lambdas that reference it, where it would be
    re-evaluated for every element. Lambda arguments are never inlined.
    """
    return transform(array(value), lambda x: body(x))[0]


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct from the given fields. Field order determines how the struct sorts."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def clamp(value: Column, limit: float) -> Column:
    """Clamp the value to the range [`-limit`, `limit`]."""
    return greatest(least(value, lit(limit)), lit(-limit))


def strip_bytes(
    text: ColumnOrName, leading: Column | int = 0, trailing: int = 0
) -> Column:
    """Strip leading and trailing bytes. Unlike `substring` on text, this avoids a character scan."""
    remaining_length = octet_length(text) - leading - trailing
    return substring(
        as_column(text).cast("binary"), lit(leading) + 1, remaining_length
    ).cast("string")


def int_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def null_if_negative(value: ColumnOrName) -> Column:
    """Replace negative values, which are sentinels for unknown, with null."""
    return when(as_column(value) >= 0, as_column(value))


def at_least_zero(value: ColumnOrName) -> Column:
    """Replace null and negative values with 0."""
    return greatest(value, lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def array_count(items: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy `predicate`."""
    return size(F.filter(items, predicate))


def array_sum(items: ColumnOrName, value_fn: Callable[[Column], Column]) -> Column:
    """Sum `value_fn` over an array's elements as BIGINT, treating null values as 0."""
    return aggregate(
        items, lit(0).cast("long"), lambda acc, x: acc + coalesce(value_fn(x), lit(0))
    )

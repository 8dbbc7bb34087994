"""General-purpose column expression helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    exp,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, no matter how many times ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column) -> Column:
    """Sum an integer array. Returns 0 for an empty array."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute integer floor division, exact over the full ``bigint`` range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that products of counts are exact and don't overflow."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(19,0)")


def to_exact_decimal(polarity: Column) -> Column:
    """Cast a polarity to decimal so that sums are exact and a value can be retracted without rounding error."""
    return polarity.cast("decimal(22,15)")


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def digest(*columns: Column | str) -> Column:
    """Hash the columns with SHA-256 to compare long texts without shuffling them. Null and empty hash differently."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return unhex(sha2(to_json(struct(*columns), options), 256))

"""Parsing, annualizing and rounding of amounts. None of these functions raise on invalid input."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    create_map,
    expr,
    lit,
    lower,
    replace,
    try_element_at,
    when,
)

# Sign, digits, fraction and exponent. A bare cast would also accept "1f" or "0x1p3".
DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"

# Pay periods per year; any other period is treated as yearly.
PERIODS_PER_YEAR = {"weekly": 52, "monthly": 12}

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# Doubles at or above this magnitude have no fractional part.
MIN_INTEGRAL_DOUBLE = 2.0**52


def is_finite(number: Column) -> Column:
    """Check whether ``number`` is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < float("inf")


def finite_double(text: Column) -> Column:
    """Cast ``text`` to a double, returning null if the cast fails or the result is not finite."""
    number = text.try_cast("double")
    return when(is_finite(number), number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, allowing surrounding spaces. Returns null if invalid."""
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), finite_double(text))


def has_amount(text: Column) -> Column:
    """Check whether a free-text answer contains an amount, defined as any digit from 1 to 9."""
    return text.rlike("[1-9]")


def parse_amount(text: Column) -> Column:
    """Parse a number after removing digit-grouping commas. Returns null if invalid."""
    return parse_decimal(replace(text, lit(",")))


def periods_per_year(period: Column) -> Column:
    """Return the annualization factor for a pay ``period`` (case-insensitive)."""
    return coalesce(lookup(PERIODS_PER_YEAR, lower(period)), lit(1))


def annualize(amount: Column, period: Column) -> Column:
    """Convert an ``amount`` paid once per ``period`` to annual pay."""
    return amount * periods_per_year(period)


def truncate_int(number: Column) -> Column:
    """Truncate toward zero, clamping to the 32-bit integer range."""
    clamped = (
        when(number > INT_MAX, INT_MAX)
        .when(number < INT_MIN, INT_MIN)
        .otherwise(number)
    )
    return clamped.cast("int")


def ceil_cents(number: Column) -> Column:
    """Round up to the nearest cent. Huge values bypass ``ceil``, which saturates at 64 bits."""
    cents = number * 100
    return (
        when(F.abs(cents) < MIN_INTEGRAL_DOUBLE, ceil(cents).cast("double")).otherwise(
            cents
        )
        / 100
    )


def zero_below(number: Column, threshold: float) -> Column:
    """Replace values below ``threshold`` with zero to remove floating-point noise."""
    return when(number < threshold, 0.0).otherwise(number)


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal from one expression, avoiding a JVM call per element."""
    literals = ", ".join(f"{int(value)}L" for value in values)
    return expr(f"array({literals})").cast("array<bigint>")


def lookup(mapping: Mapping, key: Column) -> Column:
    """Look up ``key`` in a small literal mapping, returning null if it is missing."""
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*entries), key) if entries else lit(None)

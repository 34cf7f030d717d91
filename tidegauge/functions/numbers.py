"""Numeric parsing, validation and formatting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts NaN, inf, 1d, 1.5f and 0x1p3, none of them valid measurements.
DECIMAL_LITERAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
INTEGER_LITERAL = r"[+-]?[0-9]+"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(value: Column | str) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def power_of_two_scale(magnitude: Column) -> Column:
    """Return the power of two that scales ``magnitude`` to near 1. Multiplying by it adds no rounding error."""
    return F.pow(2, -F.greatest(F.floor(F.log2(magnitude)), F.lit(-1000)))


def parse_number(text: Column, padded: bool = False) -> Column:
    """Parse an ASCII decimal or scientific-notation literal as a double, returning null if invalid or non-finite.

    With ``padded``, leading and trailing spaces are allowed.
    """
    pattern = f" *{DECIMAL_LITERAL} *" if padded else DECIMAL_LITERAL
    return F.when(is_full_match(text, pattern), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer literal as a bigint, returning null if it is invalid."""
    return F.when(is_full_match(text, INTEGER_LITERAL), text.try_cast("bigint"))


def format_decimal(value: Column | str, places: int) -> Column:
    """Format with exactly ``places`` decimals, half-even rounding and no thousands separators."""
    return F.call_function("format_number", value, F.lit("0." + "0" * places))


def min_max_percent(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale ``value`` so that ``low`` is 0 and ``high`` is 100. Return null if they are equal."""
    # Halving is exact and keeps the subtractions from overflowing.
    return F.try_divide(value / 2 - low / 2, high / 2 - low / 2) * 100


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Aggregate the Pearson correlation, returning null if either column is constant (where ``corr`` raises)."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)

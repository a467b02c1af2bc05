"""Column expressions for measure values, which may be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, isnotnull, lit, nanvl, try_divide, when

# Stricter than Spark's cast, which accepts whitespace, "NaN", "Infinity", "1d" and hex floats.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent as a double; return null if it is invalid."""
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))


def is_not_missing(value: Column | str) -> Column:
    """Check that the value is neither null nor NaN. Infinity is not treated as missing."""
    return isnotnull(value) & ~isnan(value)


def is_finite(value: Column | str) -> Column:
    """Check that the value is finite. Spark orders NaN above infinity, so ``<`` excludes both."""
    return F.abs(value) < math.inf


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def percent_change(value: Column, previous: Column) -> Column:
    """Return the change as a percentage of ``abs(previous)``, or null if that is null or zero."""
    return try_divide(100 * (value - previous), F.abs(previous))

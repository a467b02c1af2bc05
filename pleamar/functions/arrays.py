"""Row-level helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    size,
    transform,
    when,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def count_non_null(values: Column) -> Column:
    """Count the non-null elements of an array."""
    return size(array_compact(values))


def try_cast_array(strings: Column, pattern: str, data_type: str) -> Column:
    """Cast strings to ``data_type``; return null if any non-null one fails the pattern or cast.

    The pattern must not match a comma: it runs once over the joined strings, not per element.
    """
    all_match = array_join(strings, ",").rlike(rf"\A(?:{pattern}(?:,|\z))*+\z")
    return let(
        transform(strings, lambda text: text.try_cast(data_type)),
        lambda values: when(
            (count_non_null(values) == count_non_null(strings)) & all_match, values
        ),
    )

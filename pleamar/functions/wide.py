"""Helpers that apply one expression to every measure column of a wide row.

They take SQL templates with ``{0}`` as the measure placeholder. Building each expression from
Column objects takes dozens of JVM calls, which together can take longer than a small job itself.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

NAN_TO_NULL_SQL = "nanvl({0}, NULL)"
FINITE_OR_NULL_SQL = "CASE WHEN abs({0}) < double('Infinity') THEN {0} END"


def transform_measures(template: str, measures: Iterable[str]) -> list[Column]:
    """Apply the template to each measure, preserving its column name."""
    return [expr(f"{template} AS {{0}}".format(f"`{name}`")) for name in measures]


def measure_array(measures: Iterable[str], template: str = "{0}") -> Column:
    """Build an array of the measures in order, applying the template to each."""
    return expr(
        f"array({', '.join(template.format(f'`{name}`') for name in measures)})"
    )


def count_non_null_measures(measures: Iterable[str], template: str = "{0}") -> Column:
    """Count the measures that are non-null after applying the template."""
    return expr(
        " + ".join(
            f"int({predicate})"
            for predicate in _not_null_predicates(measures, template)
        )
    )


def all_measures_non_null(measures: Iterable[str], template: str = "{0}") -> Column:
    """Check that all measures are non-null after applying the template."""
    return expr(" AND ".join(_not_null_predicates(measures, template)))


def _not_null_predicates(measures: Iterable[str], template: str) -> list[str]:
    return [f"{template} IS NOT NULL".format(f"`{name}`") for name in measures]

"""Tests for catalog validation and lookups."""

import pytest

from pleamar.catalog import STANDARD_CATALOG, Catalog
from tests.made_up import ABC_CATALOG, make_df, collect_sorted


def test_catalog_round_trips_through_dataframe(spark):
    reordered_df = STANDARD_CATALOG.to_frame(spark).orderBy("code")
    assert Catalog.from_frame(reordered_df) == STANDARD_CATALOG


def test_lookups_match_exactly_and_return_null_for_unknown_keys(spark):
    df = make_df(
        spark, "code string, serie string", [("code_b", "c"), ("CODE_B", "c ")]
    )
    result_df = df.repartition(1).select(
        ABC_CATALOG.name_of("code"),
        ABC_CATALOG.code_of("serie"),
        ABC_CATALOG.ordinal_of("serie"),
    )
    assert collect_sorted(result_df) == [(None, None, None), ("b", "code_c", 3)]


def test_with_series_is_idempotent():
    extended = ABC_CATALOG.with_series("code_d", "d")
    assert extended.names == ("a", "b", "c", "d")
    assert extended.with_series("code_d", "d") == extended


@pytest.mark.parametrize(
    "code, name",
    [("code_a", "d"), ("code_d", "a"), ("code_d", "fecha"), ("code_d", "d`; --")],
)
def test_rejects_conflicting_or_unsafe_series(code, name):
    with pytest.raises(ValueError):
        ABC_CATALOG.with_series(code, name)


def test_large_catalog_is_not_truncated(spark):
    catalog_df = spark.range(2000).selectExpr(
        "concat('c', id) AS code", "concat('s', id) AS serie", "id AS ordinal"
    )
    assert Catalog.from_frame(catalog_df).names == tuple(f"s{n}" for n in range(2000))

"""Tests for merging incremental batches into the current values table."""

from pleamar.history.versions import CURRENT_VALUES_SCHEMA, merge_current_values
from pleamar.schemas import OBSERVATIONS
from pleamar.sources.tables import ParquetTable
from tests.made_up import ABC_CATALOG, make_df, make_snapshot, collect_sorted


def test_merge_does_not_rewrite_unaffected_files(spark, home):
    def merge_batch(run_id: int, days: list[int]) -> set[str]:
        merge_current_values(
            make_df(spark, OBSERVATIONS, make_snapshot(1, run_id, days, "a")),
            ABC_CATALOG,
            table,
        )
        return set(table.read().inputFiles())

    table = ParquetTable(home, CURRENT_VALUES_SCHEMA)
    files_v1 = merge_batch(1, [1, 2])
    files_v2 = merge_batch(2, [8, 9])
    files_v3 = merge_batch(3, [9, 10])
    assert files_v2 & files_v3 == files_v1
    current_rows = [(row[2].day, *row[4:]) for row in collect_sorted(table.read())]
    assert current_rows == [(1, 1, 1), (2, 1, 1), (8, 2, 2), (9, 3, 2), (10, 3, 3)]

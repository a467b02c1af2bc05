"""Tests for the persisted output and idempotency of maintenance jobs."""

from pleamar import schemas
from pleamar.catalog import STANDARD_CATALOG, STANDARD_MEASURES, Catalog
from pleamar.history.versions import CURRENT_VALUES_SCHEMA, merge_current_values
from pleamar.maintenance import queries
from pleamar.maintenance.archive import BodyArchive
from pleamar.sources.tables import ParquetTable
from pleamar.workspace import Workspace
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.made_up import (
    ABC_CATALOG,
    NOON,
    make_df,
    march,
    make_snapshot,
    collect_sorted,
)


def test_upsert_revisions_is_idempotent(spark, awkward_dir, home):
    first_df, second_df = (
        queries.upsert_revisions(spark, awkward_dir, home.path) for _ in range(2)
    )
    assert_same_rows(
        second_df.drop("merge_action").toArrow(),
        first_df.drop("merge_action").toArrow(),
    )


def test_backfill_is_append_only_and_idempotent(spark, awkward_dir, home):
    workspace = Workspace(spark, awkward_dir, home.path)
    backfilled_df = queries.backfill_missing_dates(spark, awkward_dir, home.path)
    assert queries.backfill_missing_dates(spark, awkward_dir, home.path).isEmpty()
    expected_df = (
        Workspace(spark, awkward_dir)
        .panel()
        .union(backfilled_df.drop("run_id", "below_mark"))
    )
    assert_same_rows(workspace.open_target().read().toArrow(), expected_df.toArrow())


def test_clean_target_row_counts_reconcile_after_rerun(spark, awkward_dir, home):
    clean_df = queries.clean_target(spark, awkward_dir, home.path)
    assert_matches_definition(queries.clean_target, spark, awkward_dir, home=home.path)
    quarantine = ParquetTable(
        home / "incomplete_rows", schemas.panel_schema(STANDARD_MEASURES)
    )
    n_valid = sum(row.n_copies for row in clean_df.collect())
    assert (
        n_valid + quarantine.read().count()
        == Workspace(spark, awkward_dir).panel().count()
    )


def test_add_series_column_is_idempotent(spark, awkward_dir, home):
    workspace = Workspace(spark, awkward_dir, home.path)
    queries.add_series_column(spark, awkward_dir, home.path)
    assert_matches_definition(
        queries.add_series_column, spark, awkward_dir, home=home.path
    )
    catalog_df = workspace.open_catalog().read()
    assert Catalog.from_frame(catalog_df.filter("ordinal <= 18")) == STANDARD_CATALOG
    assert collect_sorted(catalog_df.filter("ordinal > 18")) == [
        ("int_politica", "tasa_politica", 19)
    ]
    assert workspace.open_target().version() == 1
    assert (
        "tasa_politica"
        in queries.upsert_revisions(spark, awkward_dir, home.path).columns
    )


def test_series_filter_prunes_long_table_partitions(spark, awkward_dir, capsys):
    queries.panel_to_long(spark, awkward_dir).filter("serie = 'merval'").explain(
        "formatted"
    )
    assert "PartitionFilters: [isnotnull(serie" in capsys.readouterr().out


def test_archive_restores_every_body_exactly(spark, home):
    bodies = ["día", "día", "Día", "día ", "", "día", None]
    rows = [(n, 1, 1, "usd", 1, NOON, 200, body) for n, body in enumerate(bodies)]
    archive = BodyArchive(home)
    archive.rebuild(make_df(spark, schemas.PAYLOADS, rows * 2))
    assert archive.bodies.read().count() == 5
    assert collect_sorted(archive.restore().select("payload_id", "body")) == list(
        enumerate(bodies[:-1])
    )


def test_late_or_replayed_run_does_not_overwrite_newer_values(spark, home):
    table = ParquetTable(home, CURRENT_VALUES_SCHEMA)
    older = make_snapshot(1, 1, [1, 2], ["a"])
    newer = make_snapshot(1, 2, [2], ["a"])
    for batch in (newer, older, older, [(1, 3, "a", march(1), None, NOON)]):
        merge_current_values(
            make_df(spark, schemas.OBSERVATIONS, batch), ABC_CATALOG, table
        )
    assert collect_sorted(table.read()) == [
        (1, "a", march(1), 1.0, 1, 1),
        (1, "a", march(2), 2.0, 2, 1),
    ]

"""Entry points for running maintenance jobs on a data directory.

The data directory is never modified. Each job operates on tables under ``home`` or in a new scratch
directory, where the target table is initialized with the previously loaded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, isnotnull, octet_length

from pleamar.functions.values import is_not_missing
from pleamar.maintenance import target as changes
from pleamar.maintenance.archive import BodyArchive
from pleamar.operators.reshape import partition_for_cells, to_long
from pleamar.schemas import FEED_DATE_KEY, POINT_KEY, panel_schema
from pleamar.sources.tables import ParquetTable
from pleamar.workspace import Workspace


def upsert_revisions(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert revised and late-arriving dates, and return the target with each row's change type."""
    workspace = Workspace(spark, data_dir, home)
    target = workspace.open_target(workspace.catalog.names)
    return changes.upsert_revisions(workspace.observations(), workspace.catalog, target)


def backfill_missing_dates(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Append all complete dates missing from the target, including gaps, and return those rows."""
    workspace = Workspace(spark, data_dir, home)
    target = workspace.open_target(workspace.catalog.names)
    return changes.backfill_missing_dates(
        workspace.observations(), workspace.catalog, target
    )


def clean_target(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Remove duplicates left by repeated loads and quarantine incomplete rows."""
    workspace = Workspace(spark, data_dir, home)
    target = workspace.open_target()
    quarantine = ParquetTable(
        workspace.home / "incomplete_rows", panel_schema(target.measures)
    )
    return changes.deduplicate_and_quarantine(target, quarantine)


def compact_target(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Compact the target's small files and return its rows with their file paths."""
    target = Workspace(spark, data_dir, home).open_target()
    target.compact(file_bytes)
    return target.read().withColumn("data_file", input_file_name())


def add_series_column(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    code: str = "int_politica",
    name: str = "tasa_politica",
) -> DataFrame:
    """Add a series to the catalog and the target, backfill its history, and return the target."""
    workspace = Workspace(spark, data_dir, home)
    catalog_table = workspace.open_catalog()
    target = workspace.open_target()
    return changes.add_series(
        code, name, workspace.observations(), catalog_table, target
    ).read()


def panel_to_long(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write the panel in long format, with one row per distinct value.

    The output is partitioned by series so that single-series reads can use partition pruning.
    """
    workspace = Workspace(spark, data_dir, home)
    catalog = workspace.catalog
    table = ParquetTable(
        workspace.home / "long_panel",
        "feed_id bigint, serie string, code string, fecha date, valor double, n_rows bigint",
        partition_by=["serie"],
    )
    # Count duplicates and partition by feed and date before unpivoting multiplies the row count.
    wide_df = workspace.panel(catalog.names).filter(isnotnull("fecha"))
    n_cells = wide_df.count() * len(catalog)
    deduplicated_df = partition_for_cells(
        wide_df.groupBy(*wide_df.columns).count(), FEED_DATE_KEY, n_cells
    )
    long_df = (
        to_long(deduplicated_df, [*FEED_DATE_KEY, "count"], catalog.names)
        .filter(is_not_missing("valor"))
        .groupBy(*POINT_KEY, "valor")
        .agg(F.sum("count").alias("n_rows"))
    )
    return table.overwrite(long_df.withColumn("code", catalog.code_of("serie"))).rows


def archive_distinct_bodies(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Archive deduplicated bodies and return each response's archive reference and body size."""
    workspace = Workspace(spark, data_dir, home)
    archive = BodyArchive(workspace.home / "archive")
    archive.rebuild(workspace.payloads())
    body_bytes = octet_length("body").cast("bigint").alias("body_bytes")
    return archive.restore().select(
        "payload_id", "stored_payload_id", "n_identical", body_bytes
    )

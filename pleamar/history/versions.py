"""Current values, version history and run-to-run changes for each point."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from pleamar.catalog import Catalog
from pleamar.functions.dates import utc_timestamp_literal
from pleamar.operators.observations import non_null_observations
from pleamar.operators.ordering import with_previous_run
from pleamar.operators.reshape import to_long, to_wide
from pleamar.schemas import POINT_KEY, RUN_KEY, RUN_DATE_KEY
from pleamar.scratch import materialize
from pleamar.sources.tables import ParquetTable

CURRENT_VALUES_SCHEMA = "feed_id bigint, serie string, fecha date, valor double, run_id bigint, first_run_id bigint"
VALUE_HISTORY_SCHEMA = (
    "feed_id bigint, serie string, fecha date, version_no int, valor double, "
    "from_run_id bigint, to_run_id bigint, n_runs bigint"
)


def split_by_fetch_time(observations: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split observations into consecutive batches that cover equal ``fetched_at`` intervals."""
    min_time, max_time = observations.agg(
        F.min("fetched_at"), F.max("fetched_at")
    ).first()
    if min_time is None:
        return [observations]
    cutoffs = [
        min_time + (max_time - min_time) * i / n_batches for i in range(1, n_batches)
    ]
    before_cutoff = [
        lit(False),
        *(col("fetched_at") < utc_timestamp_literal(cutoff) for cutoff in cutoffs),
        lit(True),
    ]
    return [
        observations.filter(~before_start & before_end)
        for before_start, before_end in pairwise(before_cutoff)
    ]


def merge_current_values(
    observations: DataFrame, catalog: Catalog, table: ParquetTable
) -> None:
    """Upsert a batch of observations into a table of each point's current value.

    Conflicts are resolved by ``run_id`` rather than arrival order, so the merge is idempotent,
    batches may arrive in any order, and a run may span batches. Only files containing a point
    from the batch are rewritten.
    """
    table.create_if_missing()
    incoming = non_null_observations(observations, catalog).withColumn(
        "first_run_id", col("run_id")
    )
    incoming = materialize(_get_latest_values(incoming), "instalment").rows

    def merge(existing: DataFrame) -> DataFrame:
        # Range partitioning keeps each file's date range narrow and is reused by the aggregation.
        return _get_latest_values(
            existing.union(incoming).repartitionByRange("fecha", "feed_id")
        )

    table.rewrite_matching(incoming.select(*POINT_KEY), merge)


def _get_latest_values(df: DataFrame) -> DataFrame:
    latest = df.groupBy(*POINT_KEY).agg(
        F.max(struct("run_id", "valor")).alias("newest"),
        F.min("first_run_id").alias("first_run_id"),
    )
    return latest.select(*POINT_KEY, "newest.valor", "newest.run_id", "first_run_id")


def build_value_history(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Build an SCD Type 2 history, with one row per point and run range with an unchanged value.

    ``to_run_id`` is where the next version starts, and ``n_runs`` counts the runs that reported
    this one. Windows are partitioned by point, which spreads a large feed across series and dates.
    """
    snapshots = to_wide(
        non_null_observations(observations, catalog), catalog, RUN_DATE_KEY
    )
    run_values = to_long(snapshots, RUN_DATE_KEY, catalog.names).filter(
        isnotnull("valor")
    )
    point_window = Window.partitionBy(*POINT_KEY).orderBy("run_id")
    unbounded_window = point_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = run_values.withColumns(
        {
            "unchanged": lag("valor").over(point_window).eqNullSafe(col("valor")),
            "runs_left": count("*").over(unbounded_window)
            - row_number().over(point_window)
            + 1,
        }
    ).filter("NOT unchanged")
    return version_starts.select(
        *POINT_KEY,
        row_number().over(point_window).alias("version_no"),
        "valor",
        col("run_id").alias("from_run_id"),
        lead("run_id").over(point_window).alias("to_run_id"),
        (col("runs_left") - lead("runs_left", 1, 0).over(point_window)).alias("n_runs"),
    )


def diff_snapshots(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the points each run ``added``, ``changed`` or ``removed`` since its feed's prior run.

    Snapshots are compared in wide format, so the joins shuffle one row per date, not per value.
    """
    wide = to_wide(non_null_observations(observations, catalog), catalog, RUN_DATE_KEY)
    snapshots = materialize(wide, "snapshots").rows
    run_pairs = with_previous_run(snapshots.select(*RUN_KEY).distinct())
    measures = struct(*catalog.names)
    current = snapshots.select(*RUN_DATE_KEY, measures.alias("new")).join(
        run_pairs, RUN_KEY
    )
    previous = snapshots.select(
        "feed_id",
        col("run_id").alias("previous_run_id"),
        "fecha",
        measures.alias("old"),
    ).join(run_pairs, ["feed_id", "previous_run_id"])

    join_keys = [*RUN_DATE_KEY, "previous_run_id"]
    pair_exprs = [
        f"struct(old.`{name}` AS old_valor, new.`{name}` AS new_valor) AS `{name}`"
        for name in catalog.names
    ]
    changed = (
        current.join(previous, join_keys, "full")
        .filter("NOT new <=> old")
        .selectExpr(*join_keys, *pair_exprs)
    )
    old = col("pair.old_valor")
    new = col("pair.new_valor")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        to_long(changed, join_keys, catalog.names, value="pair")
        .filter(~old.eqNullSafe(new))
        .select(
            *RUN_KEY,
            "serie",
            "fecha",
            "previous_run_id",
            change_kind.alias("change_kind"),
            old,
            new,
        )
    )

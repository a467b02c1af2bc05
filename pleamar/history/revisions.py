"""Publication lag, revision statistics and detection of stale values in the target."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bitwise_not,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    struct,
    to_date,
    when,
)

from pleamar.catalog import Catalog
from pleamar.functions.dates import utc_timestamp_literal
from pleamar.functions.values import percent_change
from pleamar.functions.wide import measure_array, count_non_null_measures
from pleamar.operators.observations import (
    finite_observations,
    non_null_observations,
    latest_cells,
    latest_panel,
)
from pleamar.operators.reshape import to_long, to_wide
from pleamar.schemas import FEED_DATE_KEY, POINT_KEY


def panel_as_of(
    observations: DataFrame, catalog: Catalog, as_of: datetime
) -> DataFrame:
    """Return the latest values fetched before ``as_of`` (UTC), counted per row in ``n_series``."""
    available = non_null_observations(observations, catalog).filter(
        col("fetched_at") < utc_timestamp_literal(as_of)
    )
    return latest_panel(available, catalog).withColumn(
        "n_series", count_non_null_measures(catalog.names)
    )


def find_stale_cells(
    observations: DataFrame, catalog: Catalog, target: DataFrame
) -> DataFrame:
    """Return the distinct target cells that are missing or differ from the latest source value."""
    source = latest_cells(non_null_observations(observations, catalog), catalog)
    cell_exprs = [
        f"struct(nanvl(loaded.`{name}`, NULL) AS loaded_valor, "
        f"source.`{name}`.valor AS source_valor, source.`{name}`.run_id AS run_id) AS `{name}`"
        for name in catalog.names
    ]
    # Deduplicate repeated loads before the join so a heavily duplicated row cannot cause skew.
    matched = (
        target.distinct().alias("loaded").join(source.alias("source"), FEED_DATE_KEY)
    )
    return (
        to_long(
            matched.selectExpr(*FEED_DATE_KEY, *cell_exprs),
            FEED_DATE_KEY,
            catalog.names,
            value="cell",
        )
        .select(*POINT_KEY, "cell.*")
        .filter("source_valor IS NOT NULL AND NOT loaded_valor <=> source_valor")
        .distinct()
    )


def get_first_and_last_values(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the first and last finite value of each point that has one in at least two runs.

    ``first_fetched_at`` is the fetch time of the first value.
    """
    # Inverting run_id makes max() pick the earliest run, breaking ties by the highest value.
    first = F.max(
        struct(bitwise_not("run_id").alias("earliness"), "valor", "fetched_at")
    )
    last = F.max(struct("run_id", "valor"))
    return (
        finite_observations(observations, catalog)
        .groupBy(*POINT_KEY)
        .agg(
            first.valor.alias("first_valor"),
            first.fetched_at.alias("first_fetched_at"),
            last.valor.alias("last_valor"),
            (F.min("run_id") < last.run_id).alias("seen_again"),
        )
        .filter("seen_again")
        .drop("seen_again")
    )


def summarize_revisions(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the number of revised points and their percent change statistics per series."""
    first = col("first_valor")
    last = col("last_valor")
    revision_pct = when(last != first, percent_change(last, first))
    return (
        get_first_and_last_values(observations, catalog)
        .groupBy("serie")
        .agg(
            count("*").alias("n_points"),
            count_if(last != first).alias("n_revised"),
            avg(revision_pct).alias("mean_pct"),
            avg(F.abs(revision_pct)).alias("mean_abs_pct"),
            F.max(F.abs(revision_pct)).alias("max_abs_pct"),
        )
    )


def publication_lag(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Summarize the days between a point's date and its first fetch, per series.

    Dates before a feed's first fetch are excluded because their lag cannot be measured. Quantiles
    are exact and computed from a lag histogram, which avoids sorting a whole series in one task.
    """
    first_seen = to_wide(
        non_null_observations(observations, catalog).withColumn(
            "seen", to_date("fetched_at")
        ),
        catalog,
        FEED_DATE_KEY,
        value="seen",
        aggregate="min({0})",
    )
    row_first_fetch = array_min(measure_array(catalog.names))
    feed_first_fetch = F.min(row_first_fetch).over(Window.partitionBy("feed_id"))
    eligible = first_seen.withColumn(
        "watched", col("fecha") >= feed_first_fetch
    ).filter("watched")
    series_window = Window.partitionBy("serie")
    histogram = (
        to_long(eligible, FEED_DATE_KEY, catalog.names, value="seen")
        .filter(isnotnull("seen"))
        .groupBy("serie", datediff("seen", "fecha").alias("lag"))
        .count()
        .withColumn("up_to_lag", F.sum("count").over(series_window.orderBy("lag")))
        .withColumn("total", F.sum("count").over(series_window))
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(when(100 * col("up_to_lag") >= percent * col("total"), col("lag")))

    return histogram.groupBy("serie").agg(
        F.sum("count").alias("n_points"),
        (F.sum(col("lag") * col("count")) / F.sum("count")).alias("mean_lag"),
        lag_percentile(50).alias("median_lag"),
        lag_percentile(95).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
    )

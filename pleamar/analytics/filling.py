"""Forward filling and as-of lookups for dates on which a series has no value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from pleamar.catalog import Catalog
from pleamar.functions.wide import count_non_null_measures
from pleamar.operators.observations import (
    finite_observations,
    non_null_observations,
    latest_panel,
)
from pleamar.operators.points import feed_date_window
from pleamar.operators.reshape import to_long
from pleamar.schemas import FEED_DATE_KEY, POINT_KEY

OFFICIAL_RATE = "dolar_oficial"

# Series denominated in local currency.
MONETARY_AMOUNTS = (
    "base_monetaria",
    "circulacion_monetaria",
    "depositos",
    "cuentas_corrientes",
    "cajas_ahorro",
    "plazos_fijos",
    "prestamos",
)


def forward_fill(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Forward-fill every day in each feed's date range, counting filled values in ``n_carried``."""
    running_window = feed_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_values = count_non_null_measures(catalog.names)
    filled = latest_panel(non_null_observations(observations, catalog), catalog).select(
        "feed_id",
        col("fecha").alias("published"),
        coalesce(date_sub(lead("fecha").over(feed_date_window()), 1), "fecha").alias(
            "until"
        ),
        n_values.alias("n_published"),
        *[last(name, True).over(running_window).alias(name) for name in catalog.names],
    )
    n_observed = when(col("age") == 0, col("n_published")).otherwise(0)
    day_offsets = sequence(lit(0), datediff("until", "published"))
    return filled.withColumn("age", explode(day_offsets)).select(
        "feed_id",
        date_add("published", "age").alias("fecha"),
        *catalog.names,
        (n_values - n_observed).alias("n_carried"),
    )


def convert_amounts_to_usd(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert each amount to USD at the latest positive official rate on or before its date.

    Rates and amounts share one wide row per date, so the as-of lookup uses a window, not a join.
    """
    required_catalog = catalog.only([OFFICIAL_RATE, *MONETARY_AMOUNTS])
    rate = col(OFFICIAL_RATE)
    quote = when(rate > 0, struct(col("fecha").alias("rate_fecha"), rate.alias("rate")))
    with_quotes = latest_panel(
        finite_observations(observations, required_catalog), required_catalog
    ).withColumn("quote", last(quote, True).over(feed_date_window()))
    return (
        to_long(
            with_quotes,
            [*FEED_DATE_KEY, "quote"],
            required_catalog.only(MONETARY_AMOUNTS).names,
        )
        .filter(isnotnull("valor"))
        .select(*POINT_KEY, "valor", "quote.*")
        .withColumn("valor_usd", col("valor") / col("rate"))
    )

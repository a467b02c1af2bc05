"""Alerts on incoming values that differ from those already loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_element_at
from pyspark.sql.streaming import DataStreamWriter

from pleamar.catalog import Catalog
from pleamar.folders import Folder
from pleamar.functions.wide import measure_array
from pleamar.operators.observations import finite_observations
from pleamar.operators.points import daily_values
from pleamar.schemas import FEED_DATE_KEY, POINT_KEY
from pleamar.scratch import materialize
from pleamar.sources.tables import ParquetTable
from pleamar.streaming.sinks import for_each_batch

ALERTS = "feed_id bigint, serie string, fecha date, valor double, loaded_valor double"


class RevisionAlerts:
    """Alerts once per distinct value outside the relative ``tolerance`` of the loaded value.

    Each micro-batch reads the target and the existing alerts only for the dates it contains.
    """

    def __init__(
        self, home: Folder, catalog: Catalog, target: DataFrame, tolerance: float
    ):
        self._home = home
        self._catalog = catalog
        self._target = target
        self._tolerance = tolerance
        self.table = ParquetTable(home / "alerts", ALERTS)

    def writer(self, observations: DataFrame) -> DataStreamWriter:
        """Build a stream writer that checks observations for revisions."""
        valid_points = finite_observations(observations, self._catalog).select(
            *POINT_KEY, "valor"
        )
        return for_each_batch(valid_points, self._home, self._compare)

    def _compare(self, batch_df: DataFrame, batch: str) -> None:
        # Distinct dates are few enough to collect, and filtering on literals enables file skipping.
        dates = [row.fecha for row in batch_df.select("fecha").distinct().collect()]
        date_filter = col("fecha").isin(dates)
        measures = self._catalog.names
        # Materialize this side so adaptive execution can split join partitions skewed by date.
        loaded = materialize(
            daily_values(self._target.filter(date_filter), measures), "loaded-dates"
        ).rows
        loaded_value = try_element_at(
            measure_array(measures), self._catalog.ordinal_of("serie")
        )
        alerts = (
            batch_df.join(loaded, FEED_DATE_KEY)
            .select(*POINT_KEY, "valor", loaded_value.alias("loaded_valor"))
            .filter(
                expr("abs(valor - loaded_valor)")
                > self._tolerance * F.abs("loaded_valor")
            )
            .distinct()
        )
        existing_alerts = self.table.read().filter(date_filter)
        self.table.append(
            alerts.join(existing_alerts, alerts.columns, "left_anti"), batch
        )

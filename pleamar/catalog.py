"""The series that make up a panel: their endpoint codes, column names and column order."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, nullif, try_element_at

_COLUMN_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_KEY_COLUMNS = {"feed_id", "run_id", "fecha", "serie", "valor"}

# The standard monetary series in column order, as (endpoint code, panel column).
_STANDARD_SERIES = (
    ("usd_of", "dolar_oficial"),
    ("usd", "dolar_paralelo"),
    ("var_usd_vs_usd_of", "brecha_dolar_oficial_paralelo"),
    ("base", "base_monetaria"),
    ("reservas", "reservas_internacionales"),
    ("base_div_res", "base_monetaria_dividida_reservas"),
    ("circulacion_monetaria", "circulacion_monetaria"),
    ("depositos", "depositos"),
    ("cuentas_corrientes", "cuentas_corrientes"),
    ("tasa_adelantos_cuenta_corriente", "tasa_adelantos_cuenta_corriente"),
    ("cajas_ahorro", "cajas_ahorro"),
    ("plazo_fijo", "plazos_fijos"),
    ("tasa_depositos_30_dias", "tasa_depositos_30_dias"),
    ("prestamos", "prestamos"),
    ("tasa_prestamos_personales", "tasa_prestamos_personales"),
    ("porc_prestamos_vs_depositos", "porc_prestamos_vs_depositos"),
    ("merval", "merval"),
    ("merval_usd", "merval_usd"),
)


@dataclass(frozen=True)
class Catalog:
    """Endpoint codes and panel columns, both in column order.

    Lookups are literal expressions, so applying a catalog never needs a join.
    """

    codes: tuple[str, ...]
    names: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.names:
            raise ValueError("a catalog holds at least one series")
        if (
            not len(set(self.codes))
            == len(set(self.names))
            == len(self.codes)
            == len(self.names)
        ):
            raise ValueError("every series needs a code and a name of its own")
        for name in self.names:
            if not _COLUMN_NAME_PATTERN.fullmatch(name) or name in _KEY_COLUMNS:
                raise ValueError(f"{name!r} cannot be the name of a panel column")

    def __len__(self) -> int:
        return len(self.names)

    @classmethod
    def of(cls, series: Iterable[tuple[str, str]]) -> Catalog:
        """Build a catalog from ``(code, name)`` pairs."""
        pairs = list(series)
        return cls(tuple(code for code, _ in pairs), tuple(name for _, name in pairs))

    @classmethod
    def from_frame(cls, df: DataFrame) -> Catalog:
        """Collect a ``(code, serie, ordinal)`` metadata table with one row per panel column."""
        rows = sorted(df.collect(), key=lambda row: row.ordinal)
        return cls.of((row.code, row.serie) for row in rows)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the catalog as a ``(code, serie, ordinal)`` DataFrame."""
        ordinal = col("id")
        return spark.range(1, len(self) + 1, numPartitions=1).select(
            try_element_at(
                _string_array_literal(self.codes), ordinal.cast("int")
            ).alias("code"),
            self.name_at(ordinal.cast("int")).alias("serie"),
            ordinal.alias("ordinal"),
        )

    def with_series(self, code: str, name: str) -> Catalog:
        """Return a catalog with the series appended, unless the exact pair is already present."""
        series = list(zip(self.codes, self.names))
        return self if (code, name) in series else Catalog.of([*series, (code, name)])

    def only(self, names: Iterable[str]) -> Catalog:
        """Return this catalog filtered to the given series names."""
        selected_names = set(names)
        return Catalog.of(
            pair for pair in zip(self.codes, self.names) if pair[1] in selected_names
        )

    def ordinal_of(self, name: Column | str) -> Column:
        """Return a series' 1-based ordinal, or null if the name is not in the catalog."""
        return _place(self.names, name)

    def name_at(self, ordinal: Column) -> Column:
        """Return the series name at a 1-based ordinal, or null if the ordinal is null."""
        # Spark treats plain ``element_at`` on a literal array as non-null, even for a null index.
        return try_element_at(_string_array_literal(self.names), ordinal)

    def name_of(self, code: Column | str) -> Column:
        """Return the column name for an endpoint code, or null if it is not in the catalog."""
        return self.name_at(_place(self.codes, code))

    def code_of(self, name: Column | str) -> Column:
        """Return the endpoint code for a column name, or null if it is not in the catalog."""
        return try_element_at(_string_array_literal(self.codes), self.ordinal_of(name))


def _string_array_literal(values: tuple[str, ...]) -> Column:
    return lit(list(values))


def _place(values: tuple[str, ...], key: Column | str) -> Column:
    key = col(key) if isinstance(key, str) else key
    return nullif(
        array_position(_string_array_literal(values), key).cast("int"), lit(0)
    )


STANDARD_CATALOG = Catalog.of(_STANDARD_SERIES)
STANDARD_MEASURES = STANDARD_CATALOG.names

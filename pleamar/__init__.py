"""Load time series into a wide, append-only panel with Spark, then audit and analyse it."""

from pleamar.catalog import STANDARD_CATALOG, Catalog

__all__ = ["STANDARD_CATALOG", "Catalog"]
__version__ = "0.1.0"

"""Statistical models of the series.

Per-series models run in batches on the executors. Models pooled over all feeds are fitted from
aggregates whose size is fixed by the catalog, and scored with column expressions.
"""

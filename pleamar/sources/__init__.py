"""Sources and sinks: the series API, Parquet tables, CSV and SQL warehouses."""

"""Data quality checks for dropped and loaded rows, and pipeline reliability metrics."""

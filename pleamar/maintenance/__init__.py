"""Data repair, schema evolution and storage layout jobs not covered by the append-only load."""

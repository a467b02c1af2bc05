"""Idempotent end-to-end jobs that connect operators to sources and sinks."""

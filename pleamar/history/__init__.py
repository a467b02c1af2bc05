"""Publication and revision history derived from overlapping snapshots.

A *point* is keyed by feed, series and date. If a run has several values for it, the maximum is used.
"""

"""Panel analytics, built using only window functions and aggregations."""

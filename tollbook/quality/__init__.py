"""Data quality: checks, load metrics, feed profiling, duplicate usage, reconciliation and lineage."""

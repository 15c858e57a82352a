"""Table lineage and its two execution modes: against a warehouse, or directly from raw data."""

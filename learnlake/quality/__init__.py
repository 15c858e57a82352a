"""Data quality rules between layers, the quarantine for failing rows, and the quality gates that can fail a run."""

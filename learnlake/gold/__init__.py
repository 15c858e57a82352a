"""Gold layer: build the star schema and daily aggregates from validated Silver data."""

"""Spark session setup, shared scratch space, file system access and concurrent job submission."""

"""Spark session creation and configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Tuning defaults that the query plans are designed for. Values set on the cluster take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which fused rule suites and wide aggregates can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A task writes to this many partitions concurrently before falling back to a sort, which can spill.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Unlike the default encoding, this one has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings that only take effect when the session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run generates far more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. Dates, hours and record ids are all derived in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def start_session(
    app_name: str = "learnlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. The master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure_session(builder.getOrCreate())

"""Queries that run each job on a directory of raw tables, in a sandbox warehouse containing only the job's inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.jobs import maintenance
from learnlake.plans.derived import FEATURE_HISTORIES
from learnlake.plans.sandbox import create_sandbox, write_derived_tables
from learnlake.quality.audit import WARNING
from learnlake.runtime.concurrency import run_concurrently
from learnlake.settings import Settings
from learnlake.silver.feedback import TABLE_BY_STAGE
from learnlake.sources.warehouse import Warehouse
from learnlake.tables import Table, bronze, gold, quality, silver

_RUN_METADATA_COLUMNS = (
    "check_time",
    "details",
    "detected_at",
    "failure_reason",
    "prediction_created_at",
)


def events_without_test_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze events that remain after purging the stream's test traffic."""
    warehouse = create_sandbox(spark, data_dir, [bronze.LEARNING_EVENTS])
    maintenance.purge_test_events(warehouse)
    return warehouse.read(bronze.LEARNING_EVENTS)

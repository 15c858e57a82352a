"""Queries that run each consumer to completion on a data folder's archived topic, ``event_messages.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.plans.sandbox import create_sandbox
from learnlake.settings import Settings
from learnlake.silver.queries import question_bank
from learnlake.sources.raw import get_raw_path
from learnlake.streaming import practice
from learnlake.tables import bronze, live

"""The log of staging loads, kept beside the staging layer.

A load notes every day before it writes it and again when it is done, so a day
whose last entry is ``started`` may be half-written and has to be staged anew.
The log also tells later readers which days were rejected, and when.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.sources.layers import path_exists

LOG_SCHEMA = "load_date date, state string, rows bigint, logged_at timestamp_ntz"


def log_root(staging_root: str) -> str:
    return staging_root.rstrip("/") + "_load_log"


def write_entries(verdicts: DataFrame, staging_root: str, accepted_state: str) -> None:
    """Log judged days (``load_date``, ``accepted``, ``rows``): accepted ones as
    ``accepted_state`` (``started`` or ``staged``), all others as ``rejected``."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    state = F.when(F.col("accepted"), accepted_state).otherwise("rejected")
    (verdicts.select("load_date", state.alias("state"), "rows", F.lit(now).cast("timestamp_ntz").alias("logged_at"))
     .coalesce(1).write.mode("append").parquet(log_root(staging_root)))


def read_load_log(spark: SparkSession, staging_root: str) -> DataFrame:
    """All entries: load day, state, raw rows judged and time of the entry."""
    root = log_root(staging_root)
    if not path_exists(spark, root):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(root)


DAY_LOG_SCHEMA = ("layer string, load_date date, accepted boolean, rows bigint, reason string, "
                  "logged_at timestamp_ntz")


def append_day_log(report: DataFrame, layer: str, log_path: str, logged_at: dt.datetime) -> None:
    """Add what one load did to each day (``load_date``, ``accepted``, ``rows``, ``reason``)
    to the lasting log at ``log_path``; ``rows`` counts written rows."""
    (report.select(F.lit(layer).alias("layer"), "load_date", "accepted", F.col("rows").cast("bigint").alias("rows"),
                   "reason", F.lit(logged_at).cast("timestamp_ntz").alias("logged_at"))
     .coalesce(1).write.mode("append").parquet(log_path))


def read_day_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The entries of all runs."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], DAY_LOG_SCHEMA)
    return spark.read.schema(DAY_LOG_SCHEMA).parquet(log_path)


def unfinished_days(spark: SparkSession, staging_root: str) -> list[dt.date]:
    """Days that a load began to write and did not finish."""
    last = read_load_log(spark, staging_root).groupBy("load_date").agg(F.max_by("state", "logged_at").alias("state"))
    return sorted(r.load_date for r in last.where("state = 'started'").collect())

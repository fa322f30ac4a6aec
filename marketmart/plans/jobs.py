"""Scheduled jobs: catch up landing and staging, then rebuild the marts.

Both are idempotent. Landing replaces whole days and only lands days missing
from raw; staging only appends days that have no staging rows. A rejected
day stays pending and is judged again on the next run, so a second run over
the same inputs writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.plans import landing, marts, staging
from marketmart.session import ensure_session
from marketmart.sources import layers, load_log
from marketmart.sources import payloads as P


def layer_day_counts(spark: SparkSession, raw_root: str, staging_root: str) -> DataFrame:
    """Per load day present in raw or staging: rows in each and the state."""
    raw = (layers.read_raw(spark, raw_root).groupBy(F.col("load_date").cast("date").alias("load_date"))
           .agg(F.count(F.lit(1)).alias("raw_rows")))
    stg = (layers.read_staging(spark, staging_root).groupBy("load_date")
           .agg(F.count(F.lit(1)).alias("staged_rows")))
    both = raw.join(stg, "load_date", "full_outer")
    staged = F.coalesce("staged_rows", F.lit(0)).cast("bigint")
    return both.select("load_date", F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
                       staged.alias("staged_rows"),
                       F.when(staged > 0, "staged").otherwise("raw_only").alias("state"))


def catch_up_loads(spark: SparkSession, payloads: DataFrame, raw_root: str, staging_root: str,
                   inserted_at: dt.datetime | None = None) -> DataFrame:
    """Land every payload day missing from raw, then stage every pending day."""
    ensure_session(spark)
    landed = layers.read_raw(spark, raw_root).select(
        F.col("load_date").cast("date").alias("load_date")).distinct()
    fetched = P.with_load_date(payloads.select("fetched_at")).select("load_date").distinct()
    missing = sorted(r.load_date for r in fetched.join(landed, "load_date", "left_anti").collect())
    if missing:
        landing.land_raw_days(spark, payloads, raw_root, days=missing)
    staging.stage_raw_days(spark, layers.read_raw(spark, raw_root), staging_root, inserted_at)
    return layer_day_counts(spark, raw_root, staging_root).checkpoint(eager=True)


def load_with_log(spark: SparkSession, payloads: DataFrame, raw: DataFrame, raw_root: str, staging_root: str,
                  log_path: str) -> DataFrame:
    """Land ``payloads``, stage the pending days of ``raw``, and log every judged day.

    Returns the log entries of this run; those of earlier runs stay in the log.
    """
    logged_at = staging.utc_now()
    landed = landing.land_judged_days(spark, payloads, raw_root)
    load_log.append_day_log(landed, "raw", log_path, logged_at)
    staged = staging.stage_pending_days(spark, raw, staging_root)
    load_log.append_day_log(staged.drop("rows").withColumnRenamed("appended", "rows"), "staging", log_path, logged_at)
    return load_log.read_day_log(spark, log_path).where(F.col("logged_at") == F.lit(logged_at).cast("timestamp_ntz"))


def daily_market_refresh(spark: SparkSession, payloads: DataFrame, raw_root: str,
                         staging_root: str, marts_root: str,
                         inserted_at: dt.datetime | None = None) -> DataFrame:
    """The scheduled run: catch up, rebuild the marts, return the 13 checks.

    A staging write failure raises before the marts are touched; failed
    checks are reported, never raised.
    """
    catch_up_loads(spark, payloads, raw_root, staging_root, inserted_at)
    return marts.build_market_marts(spark, staging_root, marts_root)

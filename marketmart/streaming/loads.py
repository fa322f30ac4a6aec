"""Streaming landing and staging.

``stream_payloads_to_raw`` keeps, per (load_date, request), the id of the newest
fetch seen so far in a state table and re-lands every day a micro-batch touches
from the source's files, so the raw layer always equals a batch landing of
everything seen. A day a
later bad fetch rejects is cleared with a static partition overwrite.

``stream_raw_to_staging`` judges every day that gets new files on all its rows
and replaces it whole, so a replayed micro-batch neither stages a day twice nor
loses one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart import schemas
from marketmart.operators.joins import keep_matching
from marketmart.plans import landing, staging
from marketmart.session import ensure_session
from marketmart.sources import layers
from marketmart.sources import payloads as P
from marketmart.streaming.common import run_available

RAW_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.RAW_SCHEMA.fields)
RAW_DATA_COLUMNS = [(f.name, f.dataType.simpleString()) for f in schemas.RAW_SCHEMA.fields
                    if f.name != "load_date"]
REPORT_SCHEMA = "load_date date, accepted boolean, rows bigint, fetches bigint"
FETCH_STATE_SCHEMA = "request string, fetch_id bigint, fetched_at timestamp_ntz, load_date date"
QUARANTINE_SCHEMA = (T.StructType(list(schemas.PAYLOADS_SCHEMA.fields))
                     .add("reason", "string").add("load_date", "date"))


def _overwrite_days(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date").parquet(path))


def _stored(spark: SparkSession, path: str, days: list, schema=None) -> DataFrame | None:
    if not layers.path_exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).where(F.col("load_date").isin(days))


def stream_payloads_to_raw(spark: SparkSession, source_dir: str, raw_root: str, state_root: str,
                           checkpoint: str) -> DataFrame:
    """Land fetches as they arrive; return the per-day landing report."""
    ensure_session(spark)
    latest_path = f"{state_root}/latest_fetches"
    report_path = f"{state_root}/day_report"
    quarantine_path = f"{state_root}/quarantine"
    raw_table = layers.register_partitioned_table(spark, raw_root, RAW_DDL, "load_date")
    payload_cols = [f.name for f in schemas.PAYLOADS_SCHEMA.fields]

    def process(batch: DataFrame, batch_id: int) -> None:
        fetched = P.with_load_date(batch).persist()
        days = sorted(r.load_date for r in fetched.select("load_date").distinct().collect())
        if not days:
            fetched.unpersist()
            return
        stored = _stored(spark, latest_path, days, FETCH_STATE_SCHEMA)
        state_cols = ["request", "fetch_id", "fetched_at", "load_date"]
        combined = fetched.select(*state_cols)
        if stored is not None:
            combined = stored.select(*state_cols).unionByName(combined)
        latest = (P.latest_flag(combined.distinct()).where("latest").select(*state_cols).checkpoint(eager=True))
        _overwrite_days(latest, latest_path)

        # The time range lets the scan skip the files of other days.
        span = latest.agg(F.min("fetched_at"), F.max("fetched_at")).first()
        landed = (spark.read.schema(schemas.PAYLOADS_SCHEMA).parquet(source_dir)
                  .where(F.col("fetched_at").between(*map(F.lit, span))))
        report = landing.land_raw_days(spark, keep_matching(landed, latest, ["fetch_id"]), raw_root)
        for r in report.where(~F.col("accepted")).select("load_date").collect():
            layers.overwrite_partition_empty(spark, raw_table, "load_date", r.load_date.isoformat(),
                                      RAW_DATA_COLUMNS)
        _overwrite_days(report, report_path)

        bad = (P.fetch_outcomes(fetched.select(*payload_cols)).where(F.col("reason").isNotNull())
               .select("fetch_id", "reason"))
        kept = fetched.join(bad, "fetch_id").select(*payload_cols, "reason", "load_date")
        old = _stored(spark, quarantine_path, days, QUARANTINE_SCHEMA)
        if old is not None:
            kept = old.select(*payload_cols, "reason", "load_date").unionByName(kept)
        _overwrite_days(kept.dropDuplicates(["fetch_id"]).checkpoint(eager=True), quarantine_path)
        fetched.unpersist()

    source = spark.readStream.schema(schemas.PAYLOADS_SCHEMA).parquet(source_dir)
    run_available(source.writeStream.foreachBatch(process), checkpoint)
    if not layers.path_exists(spark, report_path):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.parquet(report_path).select("load_date", "accepted", "rows", "fetches")


STAGE_REPORT_SCHEMA = "load_date date, accepted boolean, rows bigint, appended bigint"


def stream_raw_to_staging(spark: SparkSession, source_dir: str, staging_root: str,
                          state_root: str, checkpoint: str) -> DataFrame:
    """Stage raw days as their files arrive; return the per-day report.

    A micro-batch only says which days have new files. Each such day is judged
    and written on all its rows in ``source_dir``, so it may arrive in parts.
    Days that other loads staged before are left alone.
    """
    ensure_session(spark)
    claims_path, report_path = f"{state_root}/claimed_days", f"{state_root}/day_report"

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select(F.col("load_date").cast("date").alias("load_date")).distinct()
        days = sorted(r.load_date for r in touched.dropna().collect())
        claims = _stored(spark, claims_path, days, "load_date date")
        own = {r.load_date for r in claims.collect()} if claims is not None else set()
        staged = {r.load_date for r in staging.staged_days(
            layers.read_staging(spark, staging_root).where(F.col("load_date").isin(days))).collect()}
        days = [d for d in days if d in own or d not in staged]
        if not days:
            return
        # Claimed before they are written, so a replayed batch knows its own days.
        new = [(d,) for d in days if d not in own]
        if new:
            spark.createDataFrame(new, "load_date date").coalesce(1).write.mode("append").parquet(claims_path)
        landed = spark.read.schema(schemas.RAW_SCHEMA).parquet(source_dir)
        inserted_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        _overwrite_days(staging.stage_days(spark, landed, staging_root, days, inserted_at), report_path)

    source = spark.readStream.schema(schemas.RAW_SCHEMA).parquet(source_dir)
    run_available(source.writeStream.foreachBatch(process), checkpoint)
    if not layers.path_exists(spark, report_path):
        return spark.createDataFrame([], STAGE_REPORT_SCHEMA)
    return spark.read.parquet(report_path).select("load_date", "accepted", "rows", "appended")

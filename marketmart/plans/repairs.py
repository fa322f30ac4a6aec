"""Repairs of the staging layer: days cut short, rejected for ever, or landed again.

A load stages a day whole or not at all. These jobs deal with what that rule
leaves behind. They judge and cast raw rows as the load does, never change the
raw layer, and can be run again after a crash at any point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart import schemas
from marketmart.operators.joins import keep_matching
from marketmart.plans.staging import cast_to_staging, day_verdicts, pending_days, raw_days, utc_now
from marketmart.session import ensure_session, shared_dir
from marketmart.sources import layers, load_log, tables


def day_differences(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Per load day: raw rows, staged rows, and the distinct raw ids that staging lacks.

    Both layers are counted per (day, id) in one aggregation, so no join is needed.
    """
    marked = (raw_days(raw).select("load_date", "id", F.lit(1).alias("_raw"), F.lit(0).alias("_staged"))
              .unionByName(staging.select("load_date", "id", F.lit(0).alias("_raw"), F.lit(1).alias("_staged"))))
    per_key = marked.groupBy("load_date", "id").agg(F.sum("_raw").alias("_raw"), F.sum("_staged").alias("_staged"))
    lacking = F.col("id").isNotNull() & (F.col("_raw") > 0) & (F.col("_staged") == 0)
    return per_key.groupBy("load_date").agg(
        F.sum("_raw").alias("raw_rows"), F.sum("_staged").alias("staged_rows"),
        F.count_if(lacking).alias("missing_ids"))


def staging_partial_days(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Days present in both layers whose row counts differ."""
    return day_differences(raw, staging).where("raw_rows > 0 AND staged_rows > 0 AND raw_rows <> staged_rows")


def _cast_days(spark: SparkSession, raw: DataFrame, days: list[dt.date], inserted_at: dt.datetime | None,
               keep_raw: bool = False) -> DataFrame:
    """The raw rows of the days, cast once and kept for judging and writing."""
    shared_dir(spark)
    stamp = F.lit(inserted_at or utc_now()).cast("timestamp_ntz")
    rows = raw.where(F.col("load_date").cast("date").isin(days))
    return cast_to_staging(spark, rows, stamp, strict=False, keep_raw=keep_raw).checkpoint()


def repair_partial_days(spark: SparkSession, raw: DataFrame, staging_root: str,
                        inserted_at: dt.datetime | None = None) -> DataFrame:
    """Append the raw rows that staged days lack; rows already staged are not touched.

    A day whose raw rows the staging load would reject gets nothing. A crash leaves
    at most a day that still lacks rows, which the next run completes.
    """
    ensure_session(spark)
    shared_dir(spark)
    staging = layers.read_staging(spark, staging_root)
    found = day_differences(raw, staging).where("raw_rows > 0 AND staged_rows > 0").checkpoint()
    short = [r.load_date for r in found.where("missing_ids > 0").select("load_date").collect()]
    typed = _cast_days(spark, raw, short, inserted_at)
    verdicts = day_verdicts(typed).select("load_date", "accepted").checkpoint()
    good = [r.load_date for r in verdicts.where("accepted").select("load_date").collect()]
    if good:
        # Keys alone tell what is lacking; most whole rows need not be shuffled.
        keys = ["load_date", "id"]
        stored = staging.where(F.col("load_date").isin(good)).select(*keys)
        lacking = typed.where(F.col("load_date").isin(good)).select(*keys).join(stored, keys, "left_anti").checkpoint()
        layers.append_staging(keep_matching(typed, lacking, keys), staging_root)
    appended = F.when(F.col("accepted"), F.col("missing_ids")).otherwise(0).cast("bigint")
    status = (F.when(F.col("missing_ids") == 0, "complete").when(F.col("accepted"), "repaired")
              .otherwise("rejected"))
    return found.join(verdicts, "load_date", "left").select(
        "load_date", F.col("missing_ids").alias("missing"), appended.alias("appended"),
        (F.col("staged_rows") + appended).alias("staged_rows"), status.alias("status"))


def rescue_rejected_days(spark: SparkSession, raw: DataFrame, staging_root: str, side_table: str,
                         inserted_at: dt.datetime | None = None) -> DataFrame:
    """Stage the usable rows of pending days that the staging load rejects.

    One of several equal raw rows is kept. A kept row without an id, with a value that
    cannot be cast, or whose id another kept row of the day has too goes to
    ``side_table`` as it was landed, with the reason. The load log names the days
    before they are written, so a day that a crash leaves half-written is pending again.
    """
    ensure_session(spark)
    days = pending_days(spark, raw, staging_root)
    typed = _cast_days(spark, raw, days, inserted_at, keep_raw=True)
    rejected = [r.load_date for r in day_verdicts(typed).where("NOT accepted").select("load_date").collect()]
    # The cast values follow from the raw row, so the raw row alone tells copies apart.
    raw_columns = [f"_raw.`{c}`" for c in raw.columns]
    kept = (typed.where(F.col("load_date").isin(rejected))
            .groupBy(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(raw_columns)])
            .agg(F.first(F.struct(*schemas.STAGING_COLUMNS, "_bad", "_raw")).alias("_row"),
                 F.count(F.lit(1)).alias("_rows"))
            .select("_row.*", "_rows"))
    shared_ids = (kept.where(F.col("id").isNotNull()).groupBy("load_date", "id").agg(F.count(F.lit(1)).alias("_same"))
                  .where("_same > 1"))
    reason = (F.when(F.col("id").isNull(), "null_id").when(F.col("_bad"), "bad_value")
              .when(F.col("_same").isNotNull(), "repeated_id"))
    sorted_out = kept.join(shared_ids, ["load_date", "id"], "left").withColumn("reason", reason).checkpoint()
    report = sorted_out.groupBy("load_date").agg(
        F.sum("_rows").alias("rows"), F.sum(F.col("_rows") - 1).alias("copies"),
        F.count("reason").alias("set_aside"), F.count_if(F.col("reason").isNull()).alias("appended")).checkpoint()

    aside = sorted_out.where(F.col("reason").isNotNull()).select("load_date", "reason", F.col("_raw").alias("row"))
    (aside.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date").parquet(side_table))
    written = report.where("appended > 0").select("load_date", F.lit(True).alias("accepted"), "rows")
    load_log.write_entries(written, staging_root, "started")
    layers.write_staging_days(sorted_out.where(F.col("reason").isNull()), staging_root)
    load_log.write_entries(written, staging_root, "staged")
    return report


def restage_corrected_days(spark: SparkSession, raw: DataFrame, table: str,
                           days: list[dt.date] | None = None, inserted_at: dt.datetime | None = None) -> DataFrame:
    """Replace staged days that differ from their raw rows, and count the differences.

    ``table`` is the staging table in the catalog, as :func:`layers.create_layers`
    makes it. ``days`` defaults to all days in both layers. A day that the staging
    load would reject keeps its rows. A crash leaves every day as it was or
    wholly replaced, and the next run finds those that still differ.
    """
    ensure_session(spark)
    shared_dir(spark)
    staging = spark.table(table).select(*schemas.STAGING_COLUMNS)
    if days is None:
        in_raw = raw_days(raw).select("load_date").distinct()
        days = [r.load_date for r in in_raw.collect()]
    days = sorted(set(days) & layers.registered_days(spark, table))
    typed = _cast_days(spark, raw, days, inserted_at)
    verdicts = day_verdicts(typed).checkpoint()
    good = [r.load_date for r in verdicts.where("accepted").select("load_date").collect()]

    values = F.struct(*[c for c in schemas.STAGING_COLUMNS if c not in ("load_date", "id", "inserted_at")])
    new = typed.where(F.col("load_date").isin(good)).select("load_date", "id", values.alias("_new"))
    old = staging.where(F.col("load_date").isin(good)).select("load_date", "id", values.alias("_old"))
    both = new.join(old, ["load_date", "id"], "full_outer")
    counts = both.groupBy("load_date").agg(
        F.count_if(F.col("_old").isNull()).alias("added"), F.count_if(F.col("_new").isNull()).alias("removed"),
        F.count_if(F.col("_old").isNotNull() & F.col("_new").isNotNull() & (F.col("_old") != F.col("_new")))
        .alias("changed"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    report = verdicts.join(counts, "load_date", "left").select(
        "load_date", "accepted", count("added"), count("removed"), count("changed")).checkpoint()
    replaced = [r.load_date for r in report.where("added + removed + changed > 0").select("load_date").collect()]
    if replaced:
        layers.replace_registered_days(spark, typed, table, sorted(replaced))
    return report


def staging_partial_days_query(spark: SparkSession, root: str, staging_table: str = "interrupted_snapshots") -> DataFrame:
    ensure_session(spark)
    return staging_partial_days(tables.raw_markets(spark, root), tables.read_table(spark, root, staging_table))


STAGING_PARTIAL_DAYS_SQL = """
WITH r AS (SELECT CAST(load_date AS DATE) AS load_date, count(*) AS raw_rows FROM raw_markets GROUP BY 1),
s AS (SELECT load_date, count(*) AS staged_rows FROM interrupted_snapshots GROUP BY 1)
SELECT load_date, raw_rows, staged_rows,
       (SELECT count(DISTINCT m.id) FROM raw_markets m
        WHERE CAST(m.load_date AS DATE) = r.load_date AND m.id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM interrupted_snapshots i
                          WHERE i.load_date = CAST(m.load_date AS DATE) AND i.id = m.id)) AS missing_ids
FROM r JOIN s USING (load_date) WHERE raw_rows <> staged_rows
"""

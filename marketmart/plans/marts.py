"""Mart build: the staging view, the coin dimension, the daily fact and the
13 declared checks, plus incremental maintenance of the two tables.

The full build rewrites both tables from staging. The incremental paths use
the staging audit column ``inserted_at``: the dimension merges only coins
that received newer rows, and the fact rewrites only the load days that
received rows. A small watermark table next to each mart records how far it
has read, so a rerun with no new rows writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart import schemas
from marketmart.operators import quality
from marketmart.operators.windows import latest_per_key
from marketmart.plans.models import (dim_coin_from_view, fct_market_daily_from_view,
                                     stg_markets)
from marketmart.session import ensure_session
from marketmart.sources import layers, tables

# Hash buckets of the stored dimension; a merge rewrites only touched buckets.
DIM_BUCKETS = 64


def stg_markets_view_sql(staging_root: str) -> str:
    cols = ", ".join(f"`{src}` AS `{dst}`" for src, dst in schemas.STG_MARKETS_COLUMNS)
    return f"SELECT {cols} FROM parquet.`{staging_root}`"


def materialize_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Publish ``sql`` as a view of the catalog. The view keeps the query text, so it
    is re-planned on every use and sees rows appended after it was created."""
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {sql}")
    return spark.table(name)


def materialize_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Fully rebuild a mart table at ``path``; partitions without new rows go too."""
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
              .option("maxRecordsPerFile", layers.MAX_RECORDS_PER_FILE))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*schemas.FCT_MARKET_DAILY_COLUMNS)


def build_market_marts(spark: SparkSession, staging_root: str, marts_root: str,
                       view_name: str = "stg_markets") -> DataFrame:
    """Rebuild view, dimension and fact from staging; store and return the
    13 check results, computed on the published models."""
    ensure_session(spark)
    view = materialize_view(spark, view_name, stg_markets_view_sql(staging_root))
    dim_path, fct_path = f"{marts_root}/dim_coin", f"{marts_root}/fct_market_daily"
    materialize_table(dim_coin_from_view(view), dim_path)
    materialize_table(fct_market_daily_from_view(view), fct_path, ["load_date"])
    models = {
        "stg_markets": spark.table(view_name),
        "dim_coin": spark.read.parquet(dim_path),
        "fct_market_daily": read_fact(spark, fct_path),
    }
    report = quality.quality_report(spark, models)
    checks_path = f"{marts_root}/data_checks"
    report.write.mode("overwrite").parquet(checks_path)
    return spark.read.parquet(checks_path)


def in_memory_models(staging: DataFrame) -> dict[str, DataFrame]:
    view = stg_markets(staging)
    return {"stg_markets": view, "dim_coin": dim_coin_from_view(view),
            "fct_market_daily": fct_market_daily_from_view(view)}


def null_check_failures(staging: DataFrame) -> DataFrame:
    """Every row failing one of the ten not-null checks of the three models."""
    return quality.not_null_failures(in_memory_models(staging))


# Incremental maintenance -----------------------------------------------------

def _watermark_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_watermark"


def read_watermark(spark: SparkSession, table_path: str) -> dt.datetime | None:
    path = _watermark_path(table_path)
    if not layers.path_exists(spark, path):
        return None
    row = spark.read.parquet(path).first()
    return row.inserted_through if row else None


def write_watermark(spark: SparkSession, table_path: str, value: dt.datetime) -> None:
    (spark.createDataFrame([(value,)], "inserted_through timestamp_ntz")
     .write.mode("overwrite").parquet(_watermark_path(table_path)))


def _bucket(col):
    return F.pmod(F.xxhash64(col), F.lit(DIM_BUCKETS)).cast("int")


def dim_rows_with_source_day(staging: DataFrame) -> DataFrame:
    """Newest row per coin with the load day it came from (``as_of``)."""
    latest = latest_per_key(staging, ["id"], [F.col("load_date").desc()])
    return latest.select(F.col("id").alias("coin_id"), "symbol", "name", "ath", "ath_date",
                         "atl", "atl_date", F.col("load_date").alias("as_of"))


def write_dim_table(spark: SparkSession, staging: DataFrame, dim_path: str) -> None:
    """Build the stored dimension from ``staging`` (full rebuild)."""
    rows = dim_rows_with_source_day(staging).withColumn("bucket", _bucket(F.col("coin_id")))
    materialize_table(rows, dim_path, ["bucket"])
    through = staging.agg(F.max("inserted_at")).first()[0]
    if through is not None:
        write_watermark(spark, dim_path, through)


def read_dim_table(spark: SparkSession, dim_path: str) -> DataFrame:
    return spark.read.parquet(dim_path).select(*schemas.DIM_COIN_COLUMNS)


def merge_dim_coin(spark: SparkSession, staging: DataFrame, dim_path: str,
                   since: dt.datetime | None = None) -> int:
    """Merge staging rows inserted after the watermark into the stored dimension.

    ``since`` takes the watermark's place only while there is none, so it never
    skips rows that were not merged yet.

    Per coin the row with the greatest load day wins over stored and new rows,
    so a day loaded late never replaces a newer day. Only hash buckets holding
    a changed coin are rewritten. Returns the number of rewritten buckets.
    """
    ensure_session(spark)
    mark = read_watermark(spark, dim_path)
    after = since if mark is None else mark
    new = staging if after is None else staging.where(F.col("inserted_at") > F.lit(after))
    through = new.agg(F.max("inserted_at")).first()[0]
    if through is None:
        return 0
    candidates = dim_rows_with_source_day(new).withColumn("bucket", _bucket(F.col("coin_id")))
    # The stored dimension may have no rows, and so no files, yet.
    stored = spark.read.schema(candidates.schema).parquet(dim_path)
    touched = candidates.select("bucket").distinct()
    stored_touched = stored.join(touched, "bucket", "left_semi")
    both = (stored_touched.withColumn("_new", F.lit(0))
            .unionByName(candidates.withColumn("_new", F.lit(1))))
    merged = latest_per_key(both, ["coin_id"], [F.col("as_of").desc(), F.col("_new").desc()])
    merged = merged.drop("_new").checkpoint(eager=True)
    cols = schemas.DIM_COIN_COLUMNS + ["as_of"]
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"m.{c}").eqNullSafe(F.col(f"s.{c}"))
    changed = (merged.alias("m").join(stored_touched.alias("s"), "coin_id", "left")
               .where(~same).select("m.bucket").distinct())
    changed_buckets = [r.bucket for r in changed.collect()]
    if changed_buckets:
        # Every stored row of a touched bucket is in ``merged``, so the rows of
        # a changed bucket replace that bucket whole.
        (merged.where(F.col("bucket").isin(changed_buckets)).select(*cols, "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(dim_path))
    write_watermark(spark, dim_path, max(through, mark) if mark else through)
    return len(changed_buckets)


def write_fact_table(spark: SparkSession, staging: DataFrame, fct_path: str) -> None:
    """Build the stored fact from ``staging`` (full rebuild)."""
    materialize_table(fct_market_daily_from_view(stg_markets(staging)), fct_path, ["load_date"])
    through = staging.agg(F.max("inserted_at")).first()[0]
    if through is not None:
        write_watermark(spark, fct_path, through)


def refresh_fact_days(spark: SparkSession, staging: DataFrame, fct_path: str,
                      since: dt.datetime | None = None) -> list[dt.date]:
    """Rewrite the fact partitions of load days that received staging rows
    after the watermark; other partitions are not touched. Returns the days."""
    ensure_session(spark)
    mark = read_watermark(spark, fct_path)
    after = since if mark is None else mark
    new = staging if after is None else staging.where(F.col("inserted_at") > F.lit(after))
    stats = new.groupBy("load_date").agg(F.max("inserted_at").alias("through")).collect()
    if not stats:
        return []
    days = sorted(r.load_date for r in stats)
    rows = fct_market_daily_from_view(stg_markets(staging.where(F.col("load_date").isin(days))))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", layers.MAX_RECORDS_PER_FILE)
     .partitionBy("load_date").parquet(fct_path))
    through = max(r.through for r in stats)
    write_watermark(spark, fct_path, max(through, mark) if mark else through)
    return days


# Queries over a table root -------------------------------------------------

def null_check_failures_query(spark: SparkSession, root: str) -> DataFrame:
    ensure_session(spark)
    return null_check_failures(tables.snapshots(spark, root))


NULL_CHECK_FAILURES_SQL = """
WITH dim AS (SELECT id AS coin_id, symbol, name FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_date DESC) AS rn
    FROM market_snapshots) WHERE rn = 1)
SELECT 'stg_markets' AS model, 'load_date' AS column_name, load_date, id AS coin_id
  FROM market_snapshots WHERE load_date IS NULL
UNION ALL SELECT 'stg_markets', 'coin_id', load_date, id FROM market_snapshots WHERE id IS NULL
UNION ALL SELECT 'dim_coin', 'coin_id', NULL, coin_id FROM dim WHERE coin_id IS NULL
UNION ALL SELECT 'dim_coin', 'symbol', NULL, coin_id FROM dim WHERE symbol IS NULL
UNION ALL SELECT 'dim_coin', 'name', NULL, coin_id FROM dim WHERE name IS NULL
UNION ALL SELECT 'fct_market_daily', 'load_date', load_date, id FROM market_snapshots
  WHERE load_date IS NULL
UNION ALL SELECT 'fct_market_daily', 'coin_id', load_date, id FROM market_snapshots WHERE id IS NULL
UNION ALL SELECT 'fct_market_daily', 'price', load_date, id FROM market_snapshots
  WHERE current_price IS NULL
UNION ALL SELECT 'fct_market_daily', 'market_cap', load_date, id FROM market_snapshots
  WHERE market_cap IS NULL
UNION ALL SELECT 'fct_market_daily', 'volume', load_date, id FROM market_snapshots
  WHERE total_volume IS NULL
"""

BUILD_MARKET_MARTS_SQL = """
WITH dim AS (SELECT id AS coin_id, symbol, name FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_date DESC) AS rn
    FROM market_snapshots) WHERE rn = 1),
fct AS (SELECT load_date, id AS coin_id, current_price AS price, market_cap,
               total_volume AS volume FROM market_snapshots),
results AS (
  SELECT 'stg_markets' AS model, 'not_null' AS check_name, 'load_date' AS column_name,
         (SELECT count(*) FROM fct WHERE load_date IS NULL) AS failures
  UNION ALL SELECT 'stg_markets', 'not_null', 'coin_id',
         (SELECT count(*) FROM fct WHERE coin_id IS NULL)
  UNION ALL SELECT 'dim_coin', 'not_null', 'coin_id',
         (SELECT count(*) FROM dim WHERE coin_id IS NULL)
  UNION ALL SELECT 'dim_coin', 'unique', 'coin_id',
         (SELECT count(*) FROM (SELECT coin_id FROM dim WHERE coin_id IS NOT NULL
                                GROUP BY coin_id HAVING count(*) > 1) u)
  UNION ALL SELECT 'dim_coin', 'not_null', 'symbol',
         (SELECT count(*) FROM dim WHERE symbol IS NULL)
  UNION ALL SELECT 'dim_coin', 'not_null', 'name', (SELECT count(*) FROM dim WHERE name IS NULL)
  UNION ALL SELECT 'fct_market_daily', 'not_null', 'load_date',
         (SELECT count(*) FROM fct WHERE load_date IS NULL)
  UNION ALL SELECT 'fct_market_daily', 'not_null', 'coin_id',
         (SELECT count(*) FROM fct WHERE coin_id IS NULL)
  UNION ALL SELECT 'fct_market_daily', 'relationships', 'coin_id',
         (SELECT count(*) FROM fct WHERE coin_id IS NOT NULL
            AND coin_id NOT IN (SELECT coin_id FROM dim WHERE coin_id IS NOT NULL))
  UNION ALL SELECT 'fct_market_daily', 'not_null', 'price',
         (SELECT count(*) FROM fct WHERE price IS NULL)
  UNION ALL SELECT 'fct_market_daily', 'not_null', 'market_cap',
         (SELECT count(*) FROM fct WHERE market_cap IS NULL)
  UNION ALL SELECT 'fct_market_daily', 'not_null', 'volume',
         (SELECT count(*) FROM fct WHERE volume IS NULL)
  UNION ALL SELECT 'fct_market_daily', 'unique_combination', 'load_date,coin_id',
         (SELECT count(*) FROM (SELECT load_date, coin_id FROM fct
                                GROUP BY load_date, coin_id HAVING count(*) > 1) u)
)
SELECT model, check_name, column_name, failures, failures = 0 AS passed FROM results
"""

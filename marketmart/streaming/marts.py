"""Streaming marts over staging appends: latest coin state and day counts.

Both are stateful streaming aggregations with no watermark, so rows of a day
appended weeks late still count; the state is bounded by the number of coins
and of days. Each micro-batch's updated groups are upserted into a stored
table by overwriting only the partitions they fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart import schemas
from marketmart.session import ensure_session
from marketmart.sources import layers
from marketmart.streaming.common import run_available

BUCKETS = 64
STATE_FIELDS = ["load_date", "symbol", "name", "ath", "ath_date", "atl", "atl_date"]


def _staging_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.readStream.schema(schemas.STAGING_SCHEMA).parquet(source_dir)


def stream_latest_coin_state(spark: SparkSession, source_dir: str, dim_root: str,
                             checkpoint: str) -> DataFrame:
    """Keep each coin's newest-day attributes as staging rows arrive."""
    ensure_session(spark)
    # Struct comparison orders by load_date first, so the maximum is the row
    # of the newest day whatever the arrival order.
    newest = (_staging_stream(spark, source_dir).groupBy("id")
              .agg(F.max(F.struct(*STATE_FIELDS)).alias("s")))

    def process(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(F.col("id").alias("coin_id"), "s.*").withColumn(
            "bucket", F.pmod(F.xxhash64("coin_id"), F.lit(BUCKETS)).cast("int"))
        updates = updates.checkpoint(eager=True)
        buckets = [r.bucket for r in updates.select("bucket").distinct().collect()]
        if not buckets:
            return
        merged = updates
        if layers.path_exists(spark, dim_root):
            stored = spark.read.parquet(dim_root).where(F.col("bucket").isin(buckets))
            merged = stored.join(updates.select("coin_id"), "coin_id", "left_anti") \
                .unionByName(updates)
        (merged.checkpoint(eager=True).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(dim_root))

    run_available(newest.writeStream.outputMode("update").foreachBatch(process), checkpoint)
    return spark.read.parquet(dim_root).select(F.col("coin_id"), "symbol", "name", "ath",
                                               "ath_date", "atl", "atl_date")


def stream_load_counts(spark: SparkSession, source_dir: str, counts_root: str,
                       checkpoint: str) -> DataFrame:
    """Running per-day row and missing-value counts of appended staging rows."""
    ensure_session(spark)
    counts = _staging_stream(spark, source_dir).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("current_price").isNull()).alias("null_price"),
        F.count_if(F.col("market_cap").isNull()).alias("null_market_cap"),
        F.count_if(F.col("total_volume").isNull()).alias("null_volume"))

    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_date").parquet(counts_root))

    run_available(counts.writeStream.outputMode("update").foreachBatch(process), checkpoint)
    return spark.read.parquet(counts_root).select("load_date", "rows", "null_price",
                                                  "null_market_cap", "null_volume")

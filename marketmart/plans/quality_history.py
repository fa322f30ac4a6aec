"""The declared data checks per load day, kept up to date as rows arrive.

Results are stored one partition per load day. A refresh checks only the days
that received rows since the last one; the checks of the coin dimension read the
stored dimension, into which the new rows are merged first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.operators import quality
from marketmart.plans.marts import merge_dim_coin, read_dim_table, read_watermark, write_dim_table, write_watermark
from marketmart.session import ensure_session
from marketmart.sources import layers

SCHEMA = "model string, check_name string, column_name string, failures bigint, load_date date"
DAILY_CHECKS = [c for c in quality.DECLARED_CHECKS if c.model != "dim_coin"]
DIM_CHECKS = [c for c in quality.DECLARED_CHECKS if c.model == "dim_coin"]

# Staging columns behind the columns that the checks name.
SOURCES = {"coin_id": "id", "price": "current_price", "volume": "total_volume"}


def check_days(staging: DataFrame, dim: DataFrame) -> DataFrame:
    """Failures of the view's and the fact's checks for every load day of ``staging``.

    Rows are counted per (day, coin) first, so that one aggregation and one join with
    the dimension's keys serve all checks.
    """
    measures = [c.column_name for c in DAILY_CHECKS
                if c.check_name == "not_null" and c.column_name not in ("load_date", "coin_id")]
    per_coin = staging.groupBy("load_date", F.col("id").alias("coin_id")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(SOURCES.get(m, m)).isNull()).alias(m) for m in measures])
    marked = per_coin.join(dim.select("coin_id", F.lit(True).alias("known")), "coin_id", "left")
    counted = {"load_date": F.col("load_date").isNull(), "coin_id": F.col("coin_id").isNull(),
               "relationships": F.col("coin_id").isNotNull() & F.col("known").isNull()}
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    failures = {("not_null", m): total(m) for m in measures}
    failures |= {("not_null", c): total(F.when(counted[c], F.col("rows"))) for c in ("load_date", "coin_id")}
    failures["relationships", "coin_id"] = total(F.when(counted["relationships"], F.col("rows")))
    failures["unique_combination", "load_date,coin_id"] = F.count_if(F.col("rows") > 1)
    per_day = marked.groupBy("load_date").agg(*[
        failures[c.check_name, c.column_name].alias(f"check{i}") for i, c in enumerate(DAILY_CHECKS)])
    results = F.array(*[F.struct(F.lit(c.model).alias("model"), F.lit(c.check_name).alias("check_name"),
                                 F.lit(c.column_name).alias("column_name"), F.col(f"check{i}").alias("failures"))
                        for i, c in enumerate(DAILY_CHECKS)])
    return per_day.select(F.inline(results), "load_date")


def refresh_quality_history(spark: SparkSession, staging: DataFrame, history_root: str) -> DataFrame:
    """Bring the stored results up to date with ``staging`` and return them all.

    The dimension's four checks have a NULL ``load_date``. ``rechecked`` tells which
    results this run made; without new rows it makes none. A run that crashes is
    repeated by the next one, as the mark of what was read is written last.
    """
    ensure_session(spark)
    results, dim_path = f"{history_root}/results", f"{history_root}/dim_coin"
    mark = read_watermark(spark, results)
    new = staging if mark is None else staging.where(F.col("inserted_at") > F.lit(mark))
    arrived = new.groupBy("load_date").agg(F.max("inserted_at").alias("through")).collect()
    days = sorted(r.load_date for r in arrived)
    if days:
        if layers.path_exists(spark, dim_path):
            merge_dim_coin(spark, staging, dim_path)
        else:
            write_dim_table(spark, staging, dim_path)
        dim = read_dim_table(spark, dim_path)
        found = check_days(staging.where(F.col("load_date").isin(days)), dim)
        of_dim = quality.quality_report(spark, {"dim_coin": dim}, DIM_CHECKS)
        (found.unionByName(of_dim.drop("passed").withColumn("load_date", F.lit(None).cast("date")))
         .repartition("load_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_date").parquet(results))
        write_watermark(spark, results, max(r.through for r in arrived))
    if not layers.path_exists(spark, results):
        return spark.createDataFrame([], SCHEMA).withColumn("rechecked", F.lit(False))
    rechecked = (F.col("load_date").isNull() | F.col("load_date").isin(days)) if days else F.lit(False)
    return (spark.read.schema(SCHEMA).parquet(results)
            .select("load_date", "model", "check_name", "column_name", "failures", rechecked.alias("rechecked")))


REFRESH_QUALITY_HISTORY_SQL = """
WITH dim AS (SELECT id AS coin_id, symbol, name FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_date DESC) AS rn FROM market_snapshots) WHERE rn = 1),
late AS (SELECT load_date, bool_or(inserted_at > TIMESTAMP '2025-12-20 00:00:00') AS rechecked
         FROM market_snapshots GROUP BY load_date),
daily AS (SELECT load_date, count(*) FILTER (WHERE id IS NULL) AS no_id,
                 count(*) FILTER (WHERE current_price IS NULL) AS no_price,
                 count(*) FILTER (WHERE market_cap IS NULL) AS no_cap,
                 count(*) FILTER (WHERE total_volume IS NULL) AS no_volume FROM market_snapshots GROUP BY load_date),
repeats AS (SELECT load_date, count(*) AS n FROM (
    SELECT load_date, id FROM market_snapshots GROUP BY load_date, id HAVING count(*) > 1) GROUP BY load_date),
results AS (
  SELECT load_date, 'stg_markets' AS model, 'not_null' AS check_name, 'load_date' AS column_name, 0 AS failures FROM daily
  UNION ALL SELECT load_date, 'stg_markets', 'not_null', 'coin_id', no_id FROM daily
  UNION ALL SELECT load_date, 'fct_market_daily', 'not_null', 'load_date', 0 FROM daily
  UNION ALL SELECT load_date, 'fct_market_daily', 'not_null', 'coin_id', no_id FROM daily
  UNION ALL SELECT load_date, 'fct_market_daily', 'relationships', 'coin_id', 0 FROM daily
  UNION ALL SELECT load_date, 'fct_market_daily', 'not_null', 'price', no_price FROM daily
  UNION ALL SELECT load_date, 'fct_market_daily', 'not_null', 'market_cap', no_cap FROM daily
  UNION ALL SELECT load_date, 'fct_market_daily', 'not_null', 'volume', no_volume FROM daily
  UNION ALL SELECT d.load_date, 'fct_market_daily', 'unique_combination', 'load_date,coin_id', coalesce(n, 0)
            FROM daily d LEFT JOIN repeats r ON r.load_date = d.load_date)
SELECT r.load_date, model, check_name, column_name, failures, rechecked FROM results r JOIN late l ON l.load_date = r.load_date
UNION ALL SELECT NULL, 'dim_coin', c.check_name, c.column_name,
  CASE WHEN c.check_name = 'unique' THEN 0 WHEN c.column_name = 'coin_id' THEN (SELECT count(*) FROM dim WHERE coin_id IS NULL)
       WHEN c.column_name = 'symbol' THEN (SELECT count(*) FROM dim WHERE symbol IS NULL)
       ELSE (SELECT count(*) FROM dim WHERE name IS NULL) END, (SELECT bool_or(rechecked) FROM late)
FROM (VALUES ('not_null', 'coin_id'), ('unique', 'coin_id'), ('not_null', 'symbol'), ('not_null', 'name')) c(check_name, column_name)
"""

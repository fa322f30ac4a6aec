"""Approximate aggregates with bounded memory per group.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both merge partial
sketches from every map task, so a heavy month or day never gathers its raw
values in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.session import ensure_session, new_run_dir
from marketmart.sources import tables

# Relative standard deviation of the distinct-count sketches (2^14 registers).
DISTINCT_RSD = 0.01
# Stored daily sketches have 2^14 registers: 16 KB at most, and estimates mostly within 1%.
DAILY_SKETCH_LOG_SIZE = 14
WINDOWS = (7, 30, 90)
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Symbols that the frequent-items sketch keeps; a count is off by at most about 3.5 / this of all pairs.
TRACKED_SYMBOLS = 10_000


def approx_distinct_coins_per_month(staging: DataFrame) -> DataFrame:
    """Estimated distinct coins staged per calendar month."""
    return (staging.groupBy(F.trunc("load_date", "month").alias("month"))
            .agg(F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("coins")))


def approx_change_quantiles(staging: DataFrame,
                            quantiles: tuple[float, float, float] = (0.05, 0.5, 0.95)) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each day's 24-hour change."""
    pct = F.col("price_change_percentage_24h").cast("double")
    q = F.percentile_approx(pct, list(quantiles), QUANTILE_ACCURACY)
    agg = (staging.where(F.col("price_change_percentage_24h").isNotNull())
           .groupBy("load_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select("load_date", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p95"))


def approx_top_symbols(staging: DataFrame, top: int = 20) -> DataFrame:
    """Symbols carried by the most distinct coins, from one frequent-items sketch
    over the distinct (symbol, id) pairs; its size does not grow with the symbols."""
    pairs = staging.where("symbol is not null and id is not null").select("symbol", "id").distinct()
    found = pairs.agg(F.expr(f"approx_top_k(symbol, {top}, {TRACKED_SYMBOLS})").alias("top"))
    return found.select(F.inline("top").alias("symbol", "n")).select("symbol", F.col("n").cast("double").alias("coins"))


def store_daily_coins(staging: DataFrame, path: str, days: list[dt.date] | None = None) -> None:
    """Store one distinct-count sketch of the coin ids for each load day at ``path``.

    ``days`` restricts this to days that changed; the sketches of other days stay. A
    sketch has the same greatest size however many coins its day has.
    """
    if days is not None:
        staging = staging.where(F.col("load_date").isin(days))
    (staging.groupBy("load_date").agg(F.hll_sketch_agg("id", DAILY_SKETCH_LOG_SIZE).alias("coin_ids"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if days is not None else "static")
     .partitionBy("load_date").parquet(path))


def read_daily_coins(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("coin_ids binary, load_date date").parquet(path)


def distinct_coins_between(sketches: DataFrame, first: dt.date, last: dt.date) -> float:
    """Estimated distinct coins from ``first`` to ``last``, both included."""
    within = sketches.where(F.col("load_date").between(first, last))
    return float(within.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("coin_ids")), F.lit(0))).first()[0])


def distinct_coins_by_window(sketches: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Estimated distinct coins of the last ``windows`` calendar days, for every stored day.

    Each day's sketch goes to the later days that it counts for, where sketches are
    merged before they are shuffled.
    """
    sizes = F.explode(F.array(*map(F.lit, windows)))
    reached = (sketches.select(F.col("load_date").alias("day"), "coin_ids", sizes.alias("window_days"))
               .select("coin_ids", "window_days", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)).alias("later"), "day")
               .select(F.date_add("day", F.col("later")).alias("load_date"), "window_days", "coin_ids"))
    return (reached.join(F.broadcast(sketches.select("load_date")), "load_date", "left_semi")
            .groupBy("load_date", "window_days")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("coin_ids")).cast("double").alias("coins")))


def distinct_coins_any_period_query(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily sketches of all snapshots, then answer every window from them."""
    ensure_session(spark)
    path = new_run_dir(spark, "daily-coins")
    store_daily_coins(tables.snapshots(spark, root), path)
    return distinct_coins_by_window(read_daily_coins(spark, path))


def _q(fn):
    def query(spark: SparkSession, root: str) -> DataFrame:
        ensure_session(spark)
        return fn(tables.snapshots(spark, root))
    query.__name__ = fn.__name__ + "_query"
    query.__doc__ = fn.__doc__
    return query


approx_distinct_coins_per_month_query = _q(approx_distinct_coins_per_month)
approx_change_quantiles_query = _q(approx_change_quantiles)
approx_top_symbols_query = _q(approx_top_symbols)

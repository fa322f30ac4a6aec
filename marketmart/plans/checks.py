"""Row-level checks of the staging table.

Each check is a filter over staging, or a per-day / per-coin aggregate, so
the plans are a scan with pushed-down projections and at most one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.functions.dates import end_of_day, hours_between
from marketmart.operators.joins import broadcast_checked
from marketmart.operators.ranking import number_within_groups
from marketmart.session import ensure_session
from marketmart.sources import tables


def price_outside_range(staging: DataFrame) -> DataFrame:
    """Rows whose price is outside the day's high/low, or whose range is inverted."""
    price, low, high = F.col("current_price"), F.col("low_24h"), F.col("high_24h")
    issue = (F.when(low > high, "inverted").when(price > high, "above_high")
             .when(price < low, "below_low"))
    return (staging.where(price.isNotNull() & low.isNotNull() & high.isNotNull())
            .select("load_date", "id", "current_price", "low_24h", "high_24h",
                    issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def ath_atl_consistency(staging: DataFrame) -> DataFrame:
    """Rows whose price breaks its own all-time high or low, or ath < atl."""
    price, ath, atl = F.col("current_price"), F.col("ath"), F.col("atl")
    issue = (F.when(ath.isNotNull() & atl.isNotNull() & (ath < atl), "ath_below_atl")
             .when(price.isNotNull() & ath.isNotNull() & (price > ath), "above_ath")
             .when(price.isNotNull() & atl.isNotNull() & (price < atl), "below_atl"))
    return (staging.select("load_date", "id", "current_price", "ath", "atl", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def market_cap_consistency(staging: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose cap differs from price x circulating supply by over ``tolerance``."""
    implied = F.col("current_price").cast("double") * F.col("circulating_supply").cast("double")
    cap = F.col("market_cap").cast("double")
    base = staging.where(F.col("current_price").isNotNull()
                         & F.col("circulating_supply").isNotNull()
                         & F.col("market_cap").isNotNull()).select(
        "load_date", "id", implied.alias("implied"), cap.alias("market_cap"),
        (F.col("market_cap") == 0).alias("_zero"), (F.col("market_cap") > 0).alias("_pos"))
    issue = (F.when(F.col("_zero") & (F.col("implied") > 0), "zero_cap")
             .when(F.col("_pos") & (F.abs(F.col("implied") - F.col("market_cap"))
                                    / F.col("market_cap") > tolerance), "mismatch"))
    return (base.select("load_date", "id", "implied", "market_cap", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def stale_quotes(staging: DataFrame, max_age_hours: int = 48) -> DataFrame:
    """Rows whose quote is missing or older than ``max_age_hours`` at day end."""
    eod = end_of_day(F.col("load_date"))
    cutoff = eod - F.expr(f"INTERVAL {int(max_age_hours)} HOURS")
    updated = F.col("last_updated")
    return (staging.where(updated.isNull() | (updated < cutoff))
            .select("load_date", "id", "last_updated",
                    F.when(updated.isNotNull(), hours_between(eod, updated)).alias("age_hours")))


def symbol_collisions(staging: DataFrame) -> DataFrame:
    """Symbols carried by two or more distinct ids, with the sorted ids.

    Distinct (symbol, id) pairs are formed first with a partial aggregation,
    so each id crosses the shuffle once per symbol.
    """
    pairs = staging.where(F.col("symbol").isNotNull()).select("symbol", "id").distinct()
    grouped = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("coins"), F.sort_array(F.collect_list("id")).alias("ids"))
    return grouped.where(F.col("coins") >= 2)


def rank_consistency(staging: DataFrame) -> DataFrame:
    """Rows whose source rank differs from their place in the day's cap order.

    Every row of a day is numbered, so the numbering is range-partitioned
    rather than one window task per day: a heavy day is spread over tasks.
    """
    rows = (staging.where(F.col("market_cap") > 0)
            .select("load_date", "id", "market_cap_rank", "market_cap"))
    numbered = number_within_groups(staging.sparkSession, rows, ["load_date"],
                                    [F.col("market_cap").desc(), F.col("id").asc()])
    return (numbered.where(F.col("market_cap_rank").isNotNull()
                           & (F.col("market_cap_rank") != F.col("position")))
            .select("load_date", "id", "market_cap_rank", "position"))


def late_arriving_loads(staging: DataFrame) -> DataFrame:
    """Per staged day: first append, its lag after the day's end, and whether
    a newer day had been appended earlier.

    The window runs over one row per day, which is bounded by the calendar.
    """
    days = staging.groupBy("load_date").agg(F.min("inserted_at").alias("first_inserted"))
    later = Window.orderBy(F.col("load_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    earliest_newer = F.min("first_inserted").over(later)
    return days.select(
        "load_date", "first_inserted",
        hours_between(F.col("first_inserted"), end_of_day(F.col("load_date"))).alias("lag_hours"),
        F.coalesce(earliest_newer < F.col("first_inserted"), F.lit(False)).alias("out_of_order"))


def coin_coverage_gaps(staging: DataFrame) -> DataFrame:
    """Per coin: staged span, rows, and days inside the span missing for it.

    A day counts as missing only when some coin has rows that day. Each day's
    ordinal among staged days comes from a window over one row per day; the
    per-coin side is one aggregation, and the gap count is arithmetic.
    """
    days = staging.select("load_date").distinct()
    ordinals = days.withColumn("ordinal", F.row_number().over(Window.orderBy("load_date")))
    per_coin = staging.groupBy("id").agg(
        F.min("load_date").alias("first_day"), F.max("load_date").alias("last_day"),
        F.count(F.lit(1)).alias("days_present"),
        F.count_distinct("load_date").alias("_distinct_days"))
    ords = broadcast_checked(ordinals)
    first = ords.select(F.col("load_date").alias("first_day"), F.col("ordinal").alias("_o1"))
    last = ords.select(F.col("load_date").alias("last_day"), F.col("ordinal").alias("_o2"))
    joined = per_coin.join(first, "first_day").join(last, "last_day")
    inner_active = F.col("_o2") - F.col("_o1") - 1
    inner_present = F.greatest(F.col("_distinct_days") - 2, F.lit(0))
    missing = F.when(F.col("first_day") == F.col("last_day"), F.lit(0)).otherwise(
        inner_active - inner_present)
    return joined.select("id", "first_day", "last_day", "days_present",
                         missing.cast("bigint").alias("days_missing"))


def _q(fn):
    def query(spark: SparkSession, root: str) -> DataFrame:
        ensure_session(spark)
        return fn(tables.snapshots(spark, root))
    query.__name__ = fn.__name__ + "_query"
    query.__doc__ = fn.__doc__
    return query


price_outside_range_query = _q(price_outside_range)
ath_atl_consistency_query = _q(ath_atl_consistency)
market_cap_consistency_query = _q(market_cap_consistency)
stale_quotes_query = _q(stale_quotes)
symbol_collisions_query = _q(symbol_collisions)
rank_consistency_query = _q(rank_consistency)
late_arriving_loads_query = _q(late_arriving_loads)
coin_coverage_gaps_query = _q(coin_coverage_gaps)


PRICE_OUTSIDE_RANGE_SQL = """
SELECT load_date, id, current_price, low_24h, high_24h,
       CASE WHEN low_24h > high_24h THEN 'inverted'
            WHEN current_price > high_24h THEN 'above_high'
            ELSE 'below_low' END AS issue
FROM market_snapshots
WHERE current_price IS NOT NULL AND low_24h IS NOT NULL AND high_24h IS NOT NULL
  AND (low_24h > high_24h OR current_price > high_24h OR current_price < low_24h)
"""

ATH_ATL_CONSISTENCY_SQL = """
SELECT * FROM (
  SELECT load_date, id, current_price, ath, atl,
         CASE WHEN ath < atl THEN 'ath_below_atl'
              WHEN current_price > ath THEN 'above_ath'
              WHEN current_price < atl THEN 'below_atl' END AS issue
  FROM market_snapshots)
WHERE issue IS NOT NULL
"""

STALE_QUOTES_SQL = """
SELECT load_date, id, last_updated,
       CASE WHEN last_updated IS NOT NULL THEN
         epoch_us(CAST(load_date + INTERVAL 1 DAY AS TIMESTAMP)) / 3600e6
         - epoch_us(last_updated) / 3600e6 END AS age_hours
FROM market_snapshots
WHERE last_updated IS NULL
   OR last_updated < CAST(load_date + INTERVAL 1 DAY AS TIMESTAMP) - INTERVAL 48 HOUR
"""

SYMBOL_COLLISIONS_SQL = """
SELECT symbol, count(DISTINCT id) AS coins, list_sort(list(DISTINCT id)) AS ids
FROM market_snapshots WHERE symbol IS NOT NULL
GROUP BY symbol HAVING count(DISTINCT id) >= 2
"""

RANK_CONSISTENCY_SQL = """
SELECT load_date, id, market_cap_rank, position FROM (
  SELECT load_date, id, market_cap_rank,
         CAST(row_number() OVER (PARTITION BY load_date ORDER BY market_cap DESC, id) AS INTEGER)
           AS position
  FROM market_snapshots WHERE market_cap > 0)
WHERE market_cap_rank IS NOT NULL AND market_cap_rank <> position
"""

LATE_ARRIVING_LOADS_SQL = """
WITH d AS (SELECT load_date, min(inserted_at) AS first_inserted FROM market_snapshots GROUP BY 1)
SELECT load_date, first_inserted,
       (epoch_us(first_inserted) - epoch_us(CAST(load_date + INTERVAL 1 DAY AS TIMESTAMP)))
         / 3600e6 AS lag_hours,
       coalesce(min(first_inserted) OVER (ORDER BY load_date DESC
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < first_inserted, false)
         AS out_of_order
FROM d
"""

COIN_COVERAGE_GAPS_SQL = """
WITH days AS (SELECT DISTINCT load_date FROM market_snapshots),
c AS (SELECT id, min(load_date) AS first_day, max(load_date) AS last_day, count(*) AS days_present
      FROM market_snapshots GROUP BY id)
SELECT c.id, c.first_day, c.last_day, c.days_present,
       (SELECT count(*) FROM days d
        WHERE d.load_date > c.first_day AND d.load_date < c.last_day
          AND NOT EXISTS (SELECT 1 FROM market_snapshots s
                          WHERE s.id = c.id AND s.load_date = d.load_date)) AS days_missing
FROM c
"""

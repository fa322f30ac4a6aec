"""Market analytics over the staged history.

Per-coin series use windows partitioned by ``id`` (one coin's history is at
most one row per staged day). Per-day top-k lists use ``row_number`` with a
limit, which Spark runs as a ``WindowGroupLimit`` on both sides of the
shuffle, so a heavy day never ships more than k rows per map task. Windows
without a partition key only run over one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.operators.joins import broadcast_checked
from marketmart.operators.windows import top_n_per_group
from marketmart.session import ensure_session
from marketmart.sources import tables

def by_coin():
    """Each coin's rows in load-day order."""
    return Window.partitionBy("id").orderBy("load_date")


def _double(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def daily_market_summary(staging: DataFrame) -> DataFrame:
    """Per day: coins, priced coins, exact cap and volume totals, median change."""
    return staging.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("coins"),
        F.count("current_price").alias("priced"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume"),
        F.median(_double("price_change_percentage_24h")).alias("median_change_pct"))


def market_cap_distribution(staging: DataFrame) -> DataFrame:
    """Coins and total cap of each day's power-of-ten market-cap bands.

    A cap of 1000 is in band 3 and one of 999.99 in band 2: the decimal itself is
    compared with the powers of ten that DECIMAL(38,18) can hold.
    """
    powers = F.array(*[F.lit(f"1e{k}").cast("decimal(38,18)") for k in range(-17, 20)])
    band = F.size(F.filter(powers, lambda p: F.col("market_cap") >= p)) - 18
    return (staging.where(F.col("market_cap") > 0).select("load_date", band.alias("band"), "market_cap")
            .groupBy("load_date", "band")
            .agg(F.count(F.lit(1)).alias("coins"),
                 F.sum("market_cap").cast("decimal(38,18)").alias("band_market_cap")))


def market_dominance(staging: DataFrame, top: int = 10) -> DataFrame:
    """Each day's ``top`` largest coins and their share of the day's total cap."""
    capped = staging.where(F.col("market_cap").isNotNull()).select("load_date", "id", "market_cap")
    totals = capped.groupBy("load_date").agg(F.sum(_double("market_cap")).alias("_total"))
    leaders = top_n_per_group(capped, ["load_date"],
                              [F.col("market_cap").desc(), F.col("id").asc()], 1, top)
    share = F.when(F.col("_total") != 0, _double("market_cap") / F.col("_total"))
    return (leaders.join(totals, "load_date")
            .select("load_date", "position", "id", "market_cap", share.alias("share")))


def day_ordinals(staging: DataFrame) -> DataFrame:
    """Staged days numbered 1, 2, ... in order (one row per day)."""
    days = staging.select("load_date").distinct()
    return days.withColumn("ordinal", F.row_number().over(Window.orderBy("load_date")))


def listing_churn(staging: DataFrame) -> DataFrame:
    """Per staged day: coins listed, first appearances, and coins gone since
    the previous staged day (outage days are skipped)."""
    ords = broadcast_checked(day_ordinals(staging))
    rows = staging.select("id", "load_date").distinct().join(ords, "load_date")
    w = Window.partitionBy("id").orderBy("ordinal")
    marked = rows.select(
        "load_date", "ordinal",
        F.lag("ordinal").over(w).isNull().alias("is_new"),
        (F.coalesce(F.lead("ordinal").over(w), F.lit(-1)) != F.col("ordinal") + 1).alias("leaves"))
    per_day = marked.groupBy("load_date", "ordinal").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if("is_new").alias("new_coins"),
        F.count_if("leaves").alias("_leaving"))
    prev = Window.orderBy("ordinal")
    return per_day.select(
        "load_date", "listed", "new_coins",
        F.coalesce(F.lag("_leaving").over(prev), F.lit(0)).cast("bigint").alias("gone_coins"))


def attribute_versions(staging: DataFrame, attributes: list[str]) -> DataFrame:
    """One version per unbroken run of rows in which a coin's attributes stay equal.

    NULL equals NULL. A return to older values starts a new version; a day without
    a row of the coin does not.
    """
    changed = F.row_number().over(by_coin()) == 1
    for c in attributes:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_coin()))
    runs = (staging.select("id", "load_date", *attributes)
            .withColumn("_start", changed.cast("int"))
            .withColumn("version", F.sum("_start").over(
                by_coin().rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    versions = runs.groupBy("id", "version").agg(
        *[F.min_by(c, "load_date").alias(c) for c in attributes],
        F.min("load_date").alias("valid_from"), F.max("load_date").alias("valid_to"))
    last = F.max("version").over(Window.partitionBy("id"))
    return versions.select("id", "version", *attributes, "valid_from", "valid_to",
                           (F.col("version") == last).alias("is_current"))


def coin_name_history(staging: DataFrame) -> DataFrame:
    """Versions of each coin's symbol and name."""
    return attribute_versions(staging, ["symbol", "name"])


def dim_coin_history(staging: DataFrame) -> DataFrame:
    """Versions of each coin's dimension attributes, the newest one equal to the dimension."""
    return attribute_versions(staging, ["symbol", "name", "ath", "atl"]).withColumnRenamed("id", "coin_id")


def gap_filled_daily_prices(staging: DataFrame) -> DataFrame:
    """A price for every coin on every calendar day from its first to its last row.

    Each row covers the days up to the coin's next row and shows the last known
    price and its day; both are NULL until the coin has a price.
    """
    so_far = by_coin().rowsBetween(Window.unboundedPreceding, 0)
    priced_on = F.when(F.col("current_price").isNotNull(), F.col("load_date"))
    spans = staging.select(
        "id", "load_date",
        F.last("current_price", ignorenulls=True).over(so_far).alias("price"),
        F.last(priced_on, ignorenulls=True).over(so_far).alias("price_date"),
        F.coalesce(F.date_sub(F.lead("load_date").over(by_coin()), 1), F.col("load_date")).alias("_until"))
    return spans.select(F.explode(F.sequence("load_date", "_until")).alias("load_date"), "id", "price", "price_date")


def market_dashboard(staging: DataFrame) -> DataFrame:
    """Every coin of the newest day with its market share and its weekly and monthly change.

    A change compares with the coin's last known price of at least 7 (or 30) days before.
    """
    newest = staging.agg(F.max("load_date")).first()[0]
    day = F.lit(newest).cast("date")
    price = F.col("current_price")

    def base(days: int) -> Column:
        old_enough = (F.col("load_date") <= F.date_sub(day, days)) & price.isNotNull()
        return F.max_by(price, F.when(old_enough, F.col("load_date")))

    today = staging.where(F.col("load_date") == day)
    bases = staging.groupBy("id").agg(base(7).alias("_base_7d"), base(30).alias("_base_30d"))
    total = F.lit(today.agg(F.sum(_double("market_cap"))).first()[0]).cast("double")

    def change(column: str) -> Column:
        return F.when(F.col(column) != 0, _double("current_price") / _double(column) - 1)

    return today.join(bases, "id", "left").select(
        "load_date", F.col("id").alias("coin_id"), "symbol", "name", price.alias("price"), "market_cap",
        F.when(total != 0, _double("market_cap") / total).alias("market_share"),
        change("_base_7d").alias("change_7d"), change("_base_30d").alias("change_30d"))


def daily_returns(staging: DataFrame) -> DataFrame:
    """Return of each priced row against the coin's previous snapshot."""
    rows = staging.select("id", "load_date", "current_price").select(
        "id", "load_date", "current_price",
        F.lag("load_date").over(by_coin()).alias("prev_date"),
        F.lag("current_price").over(by_coin()).alias("prev_price"))
    ok = (F.col("current_price").isNotNull() & F.col("prev_date").isNotNull()
          & (F.col("prev_price") > 0))
    return rows.where(ok).select(
        "load_date", "id", "prev_date",
        F.datediff("load_date", "prev_date").cast("int").alias("gap_days"),
        (_double("current_price") / _double("prev_price") - 1).alias("ret"))


def drawdown_from_peak(staging: DataFrame) -> DataFrame:
    """Each priced row's distance below the coin's highest price so far."""
    running = by_coin().rowsBetween(Window.unboundedPreceding, 0)
    priced = staging.where(F.col("current_price").isNotNull()).select(
        "load_date", "id", "current_price")
    with_peak = priced.withColumn("peak", F.max("current_price").over(running))
    drawdown = F.when(F.col("peak") != 0, _double("current_price") / _double("peak") - 1)
    return with_peak.select("load_date", "id", "current_price", "peak", drawdown.alias("drawdown"))


def new_all_time_highs(staging: DataFrame) -> DataFrame:
    """Rows whose reported all-time high rose above the previous reported one."""
    rows = staging.where(F.col("ath").isNotNull()).select("load_date", "id", "ath", "ath_date")
    with_prev = rows.withColumn("prev_ath", F.lag("ath").over(by_coin()))
    return (with_prev.where(F.col("prev_ath").isNotNull() & (F.col("ath") > F.col("prev_ath")))
            .select("load_date", "id", "prev_ath", "ath", "ath_date"))


def monthly_ohlc(staging: DataFrame) -> DataFrame:
    """Monthly open, high, low, close and priced days per coin."""
    priced = staging.where(F.col("current_price").isNotNull()).select(
        "id", "load_date", "current_price", F.trunc("load_date", "month").alias("month"))
    return priced.groupBy("id", "month").agg(
        F.min_by("current_price", "load_date").alias("open"),
        F.max("current_price").alias("high"), F.min("current_price").alias("low"),
        F.max_by("current_price", "load_date").alias("close"),
        F.count(F.lit(1)).alias("days"))


def top_gainers_losers(staging: DataFrame, top: int = 10) -> DataFrame:
    """Each day's ``top`` largest and smallest 24-hour price changes."""
    rows = staging.where(F.col("price_change_percentage_24h").isNotNull()).select(
        "load_date", "id", "price_change_percentage_24h")
    pct = F.col("price_change_percentage_24h")
    gainers = top_n_per_group(rows, ["load_date"], [pct.desc(), F.col("id").asc()], 1, top)
    losers = top_n_per_group(rows, ["load_date"], [pct.asc(), F.col("id").asc()], 1, top)
    cols = ["load_date", "side", "position", "id", "price_change_percentage_24h"]
    return (gainers.withColumn("side", F.lit("gainer")).select(*cols)
            .unionByName(losers.withColumn("side", F.lit("loser")).select(*cols)))


def rank_movers(staging: DataFrame, top: int = 10) -> DataFrame:
    """Each day's ``top`` biggest climbs in source rank since the previous snapshot."""
    rows = staging.select("load_date", "id", F.col("market_cap_rank").alias("cur_rank"),
                          F.lag("market_cap_rank").over(by_coin()).alias("prev_rank"))
    moved = rows.where(F.col("cur_rank").isNotNull() & F.col("prev_rank").isNotNull()).withColumn(
        "change", (F.col("prev_rank") - F.col("cur_rank")).cast("int")).where(F.col("change") > 0)
    ranked = top_n_per_group(moved, ["load_date"],
                             [F.col("change").desc(), F.col("id").asc()], 1, top)
    return ranked.select("load_date", "position", "id", "prev_rank", "cur_rank", "change")


def supply_changes(staging: DataFrame) -> DataFrame:
    """Circulating supply growth between each coin's first and last positive reading."""
    rows = staging.where(F.col("circulating_supply") > 0)
    agg = rows.groupBy("id").agg(
        F.min("load_date").alias("first_day"), F.max("load_date").alias("last_day"),
        F.min_by("circulating_supply", "load_date").alias("first_supply"),
        F.max_by("circulating_supply", "load_date").alias("last_supply"),
        F.count(F.lit(1)).alias("_n"))
    return agg.where(F.col("_n") >= 2).select(
        "id", "first_day", "last_day", "first_supply", "last_supply",
        (_double("last_supply") / _double("first_supply") - 1).alias("growth"))


def coin_lifetime_summary(staging: DataFrame) -> DataFrame:
    """One line per coin: first and last day, span, rows, first and last price
    and whether it is still listed on the newest staged day."""
    per_coin = staging.groupBy("id").agg(
        F.min("load_date").alias("first_day"), F.max("load_date").alias("last_day"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("current_price", "load_date").alias("first_price"),
        F.max_by("current_price", "load_date").alias("last_price"))
    # The newest staged day is a single date, read once and used as a literal.
    newest = staging.agg(F.max("load_date")).first()[0]
    return per_coin.select(
        "id", "first_day", "last_day",
        (F.datediff("last_day", "first_day") + 1).cast("int").alias("span_days"),
        "snapshots", "first_price", "last_price",
        (F.col("last_day") == F.lit(newest)).alias("active"))


def weekly_market_summary(staging: DataFrame) -> DataFrame:
    """Per ISO week (Monday start): days, coins, new listings, mean daily cap."""
    week = F.date_trunc("week", F.col("load_date")).cast("date")
    firsts = staging.groupBy("id").agg(F.min("load_date").alias("_first"))
    new_per_week = firsts.groupBy(F.date_trunc("week", F.col("_first")).cast("date").alias("week")) \
        .agg(F.count(F.lit(1)).alias("new_coins"))
    daily = staging.groupBy("load_date").agg(F.sum(_double("market_cap")).alias("_cap"))
    cap_per_week = daily.groupBy(week.alias("week")).agg(
        F.avg("_cap").alias("avg_total_market_cap"))
    coins = staging.groupBy(week.alias("week")).agg(
        F.count_distinct("load_date").alias("days"), F.count_distinct("id").alias("coins"))
    return (coins.join(new_per_week, "week", "left").join(cap_per_week, "week", "left")
            .select("week", "days", "coins",
                    F.coalesce("new_coins", F.lit(0)).cast("bigint").alias("new_coins"),
                    "avg_total_market_cap"))


def log_returns(staging: DataFrame) -> DataFrame:
    """``ln(price / price on the previous calendar day)`` of the same coin,
    where that row exists and both prices are positive."""
    rows = staging.select(
        "id", "load_date", "current_price",
        F.lag("load_date").over(by_coin()).alias("_pd"),
        F.lag("current_price").over(by_coin()).alias("_pp"))
    ok = ((F.col("_pd") == F.date_sub("load_date", 1)) & (F.col("current_price") > 0)
          & (F.col("_pp") > 0))
    return rows.where(ok).select("id", "load_date", F.ln(
        _double("current_price") / _double("_pp")).alias("log_return"))


def volatility_forecast(staging: DataFrame, forecast_days: int = 15, min_returns: int = 20) -> DataFrame:
    """How far each coin's price is expected to move on the next day, beside how far it moved.

    The forecast is the coin's mean absolute log return up to the day before. It is
    made for the ``forecast_days`` days that end on the day after the newest one,
    for coins with a price on the day before and at least ``min_returns`` returns.
    """
    newest = staging.agg(F.max("load_date")).first()[0]
    prices = staging.select("id", "load_date", _double("current_price").alias("_price"))

    def move(neighbour, days: int) -> Column:
        other = neighbour("_price").over(by_coin())
        adjacent = neighbour("load_date").over(by_coin()) == F.date_add("load_date", days)
        return F.when(adjacent & (F.col("_price") > 0) & (other > 0), F.abs(F.ln(F.col("_price") / other)))

    moves = prices.select("id", "load_date", "_price", move(F.lag, -1).alias("_moved"),
                          move(F.lead, 1).alias("actual"))
    so_far = by_coin().rowsBetween(Window.unboundedPreceding, 0)
    known = moves.select("id", "load_date", "_price", "actual", F.count("_moved").over(so_far).alias("_returns"),
                         F.avg("_moved").over(so_far).alias("forecast"))
    recent = F.col("load_date") > F.date_sub(F.lit(newest).cast("date"), forecast_days)
    return (known.where(recent & (F.col("_price") > 0) & (F.col("_returns") >= min_returns))
            .select(F.date_add("load_date", 1).alias("load_date"), "id", "forecast", "actual"))


def rolling_volatility_30d(staging: DataFrame, days: int = 30, min_returns: int = 10) -> DataFrame:
    """Sample standard deviation of each coin's log returns over the last
    ``days`` calendar days, for every row that has a log return."""
    rets = log_returns(staging).withColumn("_day", F.unix_date("load_date"))
    w = Window.partitionBy("id").orderBy("_day").rangeBetween(-(days - 1), 0)
    out = rets.select("load_date", "id", F.count("log_return").over(w).alias("returns"),
                      F.stddev_samp("log_return").over(w).alias("_sd"))
    return out.select("load_date", "id", "returns",
                      F.when(F.col("returns") >= min_returns, F.col("_sd")).alias("volatility"))


def moving_average_crossovers(staging: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Days where a coin's short average price crosses its long average."""
    # Whole and fractional parts are summed on their own: a sum of large prices with all
    # their decimals doesn't fit a decimal.
    part = F.pmod("current_price", F.lit(1)).cast("decimal(19,18)")
    priced = staging.where(F.col("current_price").isNotNull()).select(
        "id", "load_date", F.floor("current_price").alias("whole"), part.alias("part"))

    def total(column: str, n: int) -> Column:
        return F.sum(column).over(by_coin().rowsBetween(-(n - 1), 0))

    sums = priced.select(
        "id", "load_date", F.count(F.lit(1)).over(by_coin().rowsBetween(-(long - 1), 0)).alias("rows"),
        *[total(c, n).cast(kind).alias(f"{c}{i}") for c, kind in (("whole", "decimal(25,0)"), ("part", "decimal(24,18)"))
          for i, n in enumerate((short, long))])
    # The sign of the difference of both means. Parts differ by less than the bound on whole numbers.
    bound = F.lit(2 * short * long)
    whole = F.col("whole0") * long - F.col("whole1") * short
    side = F.signum(F.greatest(F.least(whole, bound), -bound).cast("decimal(19,0)")
                    + (F.col("part0") * long - F.col("part1") * short))
    mean = lambda i, n: (_double(f"whole{i}") + _double(f"part{i}")) / n
    sided = sums.select("load_date", "id", mean(0, short).alias("sma7"), mean(1, long).alias("sma30"),
                        F.when(F.col("rows") == long, side).alias("side"))
    with_prev = sided.withColumn("before", F.lag("side").over(by_coin()))
    direction = (F.when((F.col("before") <= 0) & (F.col("side") > 0), "up")
                 .when((F.col("before") >= 0) & (F.col("side") < 0), "down"))
    return (with_prev.select("load_date", "id", "sma7", "sma30", direction.alias("direction"))
            .where(F.col("direction").isNotNull()))


def volume_spikes(staging: DataFrame, lookback: int = 14, min_rows: int = 7,
                  factor: float = 5.0) -> DataFrame:
    """Rows whose volume exceeds ``factor`` times the median of the coin's
    preceding ``lookback`` volumes (at least ``min_rows`` of them)."""
    rows = staging.where(F.col("total_volume").isNotNull()).select(
        "id", "load_date", "total_volume")
    w = by_coin().rowsBetween(-lookback, -1)
    vals = F.sort_array(F.collect_list(_double("total_volume")).over(w))
    with_vals = rows.withColumn("_v", vals).withColumn("_n", F.size("_v"))
    n = F.col("_n")
    mid = F.element_at("_v", (F.floor(n / 2) + 1).cast("int"))
    low_mid = F.element_at("_v", F.floor(n / 2).cast("int"))
    median = F.when(n % 2 == 1, mid).otherwise((low_mid + mid) / 2)
    scored = with_vals.where(n >= min_rows).withColumn("baseline", median)
    return (scored.where((F.col("baseline") > 0)
                         & (_double("total_volume") > factor * F.col("baseline")))
            .select("load_date", "id", "total_volume", "baseline",
                    (_double("total_volume") / F.col("baseline")).alias("ratio")))


def market_cap_index(staging: DataFrame, top: int = 10, base: float = 1000.0) -> DataFrame:
    """Cap-weighted index of the ``top`` largest coins, rebalanced daily.

    Each day's constituents are the previous staged day's largest coins that
    are priced on both days; the daily factor is their cap-weighted price
    relative, and the level is the running product of factors. Pairing a day
    with the next one is an equi-join on (id, day); only one row per day
    reaches the final running product.
    """
    ords = broadcast_checked(day_ordinals(staging))
    rows = staging.select("id", "load_date", "current_price", "market_cap").join(ords, "load_date")
    prev = rows.where((F.col("market_cap") > 0) & (F.col("current_price") > 0)).select(
        "id", F.col("ordinal").alias("p_ord"), F.col("current_price").alias("p_price"),
        F.col("market_cap").alias("p_cap"))
    cur = rows.where(F.col("current_price") > 0).select(
        "id", (F.col("ordinal") - 1).alias("p_ord"), F.col("load_date").alias("d"),
        F.col("current_price").alias("d_price"))
    pairs = prev.join(cur, ["id", "p_ord"])
    chosen = top_n_per_group(pairs, ["p_ord"], [F.col("p_cap").desc(), F.col("id").asc()], 1, top)
    weighted = chosen.groupBy("d").agg(
        F.count(F.lit(1)).cast("int").alias("constituents"),
        F.sum(_double("p_cap") * _double("d_price") / _double("p_price")).alias("_num"),
        F.sum(_double("p_cap")).alias("_den"))
    days = ords.select("load_date", "ordinal").join(
        weighted.withColumnRenamed("d", "load_date"), "load_date", "left")
    factor = F.coalesce(F.col("_num") / F.col("_den"), F.lit(1.0))
    running = Window.orderBy("ordinal").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "load_date", F.coalesce("constituents", F.lit(0)).cast("int").alias("constituents"),
        (F.lit(base) * F.product(factor).over(running)).alias("level"))


def _q(fn):
    def query(spark: SparkSession, root: str) -> DataFrame:
        ensure_session(spark)
        return fn(tables.snapshots(spark, root))
    query.__name__ = fn.__name__ + "_query"
    query.__doc__ = fn.__doc__
    return query


daily_market_summary_query = _q(daily_market_summary)
market_cap_distribution_query = _q(market_cap_distribution)
market_dominance_query = _q(market_dominance)
listing_churn_query = _q(listing_churn)
coin_name_history_query = _q(coin_name_history)
dim_coin_history_query = _q(dim_coin_history)
gap_filled_daily_prices_query = _q(gap_filled_daily_prices)
market_dashboard_query = _q(market_dashboard)
volatility_forecast_query = _q(volatility_forecast)
daily_returns_query = _q(daily_returns)
drawdown_from_peak_query = _q(drawdown_from_peak)
new_all_time_highs_query = _q(new_all_time_highs)
monthly_ohlc_query = _q(monthly_ohlc)
top_gainers_losers_query = _q(top_gainers_losers)
rank_movers_query = _q(rank_movers)
supply_changes_query = _q(supply_changes)
coin_lifetime_summary_query = _q(coin_lifetime_summary)
weekly_market_summary_query = _q(weekly_market_summary)
rolling_volatility_30d_query = _q(rolling_volatility_30d)
moving_average_crossovers_query = _q(moving_average_crossovers)
volume_spikes_query = _q(volume_spikes)
market_cap_index_query = _q(market_cap_index)


# Reference SQL (DuckDB dialect) ------------------------------------------------

DAILY_MARKET_SUMMARY_SQL = """
SELECT load_date, count(*) AS coins, count(current_price) AS priced,
       sum(market_cap) AS total_market_cap, sum(total_volume) AS total_volume,
       median(CAST(price_change_percentage_24h AS DOUBLE)) AS median_change_pct
FROM market_snapshots GROUP BY load_date
"""

MARKET_CAP_DISTRIBUTION_SQL = """
WITH t AS (SELECT load_date, market_cap, split_part(CAST(market_cap AS VARCHAR), '.', 1) AS whole,
                  split_part(CAST(market_cap AS VARCHAR), '.', 2) AS part
           FROM market_snapshots WHERE market_cap > 0)
SELECT load_date, CAST(CASE WHEN market_cap >= 1 THEN length(whole) - 1
                            ELSE length(ltrim(part, '0')) - length(part) - 1 END AS INTEGER) AS band,
       count(*) AS coins, CAST(sum(market_cap) AS DECIMAL(38,18)) AS band_market_cap
FROM t GROUP BY 1, 2
"""

MARKET_DOMINANCE_SQL = """
WITH c AS (SELECT load_date, id, market_cap FROM market_snapshots WHERE market_cap IS NOT NULL),
t AS (SELECT load_date, sum(CAST(market_cap AS DOUBLE)) AS total FROM c GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY load_date ORDER BY market_cap DESC, id)
                     AS INTEGER) AS position FROM c)
SELECT r.load_date, position, id, market_cap,
       CASE WHEN total <> 0 THEN CAST(market_cap AS DOUBLE) / total END AS share
FROM r JOIN t USING (load_date) WHERE position <= 10
"""

LISTING_CHURN_SQL = """
WITH days AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS o
              FROM (SELECT DISTINCT load_date FROM market_snapshots)),
p AS (SELECT DISTINCT s.id, d.load_date, d.o FROM market_snapshots s JOIN days d USING (load_date)),
f AS (SELECT id, min(load_date) AS first_day FROM market_snapshots GROUP BY id)
SELECT d.load_date,
       (SELECT count(*) FROM p WHERE p.o = d.o) AS listed,
       (SELECT count(*) FROM f WHERE f.first_day = d.load_date) AS new_coins,
       (SELECT count(*) FROM p WHERE p.o = d.o - 1
          AND NOT EXISTS (SELECT 1 FROM p q WHERE q.id = p.id AND q.o = d.o)) AS gone_coins
FROM days d
"""

COIN_NAME_HISTORY_SQL = """
WITH r AS (SELECT id, load_date, symbol, name,
             CASE WHEN row_number() OVER w = 1 THEN 1
                  WHEN symbol IS NOT DISTINCT FROM lag(symbol) OVER w
                   AND name IS NOT DISTINCT FROM lag(name) OVER w THEN 0 ELSE 1 END AS st
           FROM market_snapshots WINDOW w AS (PARTITION BY id ORDER BY load_date)),
v AS (SELECT *, CAST(sum(st) OVER (PARTITION BY id ORDER BY load_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS version FROM r),
g AS (SELECT id, version, arg_min(symbol, load_date) AS symbol, arg_min(name, load_date) AS name,
             min(load_date) AS valid_from, max(load_date) AS valid_to FROM v GROUP BY 1, 2)
SELECT id, version, symbol, name, valid_from, valid_to,
       version = max(version) OVER (PARTITION BY id) AS is_current FROM g
"""

DIM_COIN_HISTORY_SQL = """
WITH r AS (SELECT id, load_date, symbol, name, ath, atl,
             lag(row(symbol, name, ath, atl)) OVER w IS DISTINCT FROM row(symbol, name, ath, atl) AS st
           FROM market_snapshots WINDOW w AS (PARTITION BY id ORDER BY load_date)),
v AS (SELECT *, CAST(count(*) FILTER (WHERE st) OVER (PARTITION BY id ORDER BY load_date) AS INTEGER) AS version
      FROM r)
SELECT id AS coin_id, version, any_value(symbol) AS symbol, any_value(name) AS name, any_value(ath) AS ath,
       any_value(atl) AS atl, min(load_date) AS valid_from, max(load_date) AS valid_to,
       version = max(version) OVER (PARTITION BY id) AS is_current
FROM v GROUP BY id, version
"""

GAP_FILLED_DAILY_PRICES_SQL = """
WITH span AS (SELECT id, min(load_date) AS a, max(load_date) AS b FROM market_snapshots GROUP BY id),
cal AS (SELECT id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS load_date FROM span),
priced AS (SELECT id, load_date, current_price FROM market_snapshots WHERE current_price IS NOT NULL)
SELECT cal.load_date, cal.id, current_price AS price, priced.load_date AS price_date
FROM cal ASOF LEFT JOIN priced ON cal.id = priced.id AND cal.load_date >= priced.load_date
"""

MARKET_DASHBOARD_SQL = """
WITH l AS (SELECT max(load_date) AS d FROM market_snapshots),
t AS (SELECT s.* FROM market_snapshots s, l WHERE load_date = d),
old AS (SELECT id, arg_max(current_price, load_date) FILTER (WHERE load_date <= d - 7) AS b7,
               arg_max(current_price, load_date) FILTER (WHERE load_date <= d - 30) AS b30
        FROM market_snapshots, l WHERE current_price IS NOT NULL GROUP BY id)
SELECT load_date, t.id AS coin_id, symbol, name, current_price AS price, market_cap,
       CAST(market_cap AS DOUBLE) / nullif((SELECT sum(CAST(market_cap AS DOUBLE)) FROM t), 0) AS market_share,
       CAST(current_price AS DOUBLE) / nullif(CAST(b7 AS DOUBLE), 0) - 1 AS change_7d,
       CAST(current_price AS DOUBLE) / nullif(CAST(b30 AS DOUBLE), 0) - 1 AS change_30d
FROM t LEFT JOIN old ON t.id = old.id
"""

DAILY_RETURNS_SQL = """
SELECT load_date, id, prev_date, CAST(load_date - prev_date AS INTEGER) AS gap_days,
       CAST(current_price AS DOUBLE) / CAST(prev_price AS DOUBLE) - 1 AS ret
FROM (SELECT load_date, id, current_price,
             lag(load_date) OVER w AS prev_date, lag(current_price) OVER w AS prev_price
      FROM market_snapshots WINDOW w AS (PARTITION BY id ORDER BY load_date))
WHERE current_price IS NOT NULL AND prev_date IS NOT NULL AND prev_price > 0
"""

DRAWDOWN_FROM_PEAK_SQL = """
SELECT load_date, id, current_price, peak,
       CASE WHEN peak <> 0 THEN CAST(current_price AS DOUBLE) / CAST(peak AS DOUBLE) - 1 END
         AS drawdown
FROM (SELECT load_date, id, current_price,
             max(current_price) OVER (PARTITION BY id ORDER BY load_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
      FROM market_snapshots WHERE current_price IS NOT NULL)
"""

NEW_ALL_TIME_HIGHS_SQL = """
SELECT load_date, id, prev_ath, ath, ath_date FROM (
  SELECT load_date, id, ath, ath_date,
         lag(ath) OVER (PARTITION BY id ORDER BY load_date) AS prev_ath
  FROM market_snapshots WHERE ath IS NOT NULL)
WHERE prev_ath IS NOT NULL AND ath > prev_ath
"""

MONTHLY_OHLC_SQL = """
SELECT id, CAST(date_trunc('month', load_date) AS DATE) AS month,
       arg_min(current_price, load_date) AS open, max(current_price) AS high,
       min(current_price) AS low, arg_max(current_price, load_date) AS close, count(*) AS days
FROM market_snapshots WHERE current_price IS NOT NULL GROUP BY 1, 2
"""

TOP_GAINERS_LOSERS_SQL = """
WITH r AS (SELECT load_date, id, price_change_percentage_24h,
  CAST(row_number() OVER (PARTITION BY load_date ORDER BY price_change_percentage_24h DESC, id)
       AS INTEGER) AS g,
  CAST(row_number() OVER (PARTITION BY load_date ORDER BY price_change_percentage_24h ASC, id)
       AS INTEGER) AS l
  FROM market_snapshots WHERE price_change_percentage_24h IS NOT NULL)
SELECT load_date, 'gainer' AS side, g AS position, id, price_change_percentage_24h FROM r WHERE g <= 10
UNION ALL
SELECT load_date, 'loser', l, id, price_change_percentage_24h FROM r WHERE l <= 10
"""

RANK_MOVERS_SQL = """
WITH r AS (SELECT load_date, id, market_cap_rank AS cur_rank,
                  lag(market_cap_rank) OVER (PARTITION BY id ORDER BY load_date) AS prev_rank
           FROM market_snapshots),
m AS (SELECT *, CAST(prev_rank - cur_rank AS INTEGER) AS change FROM r
      WHERE cur_rank IS NOT NULL AND prev_rank IS NOT NULL AND prev_rank - cur_rank > 0),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY load_date ORDER BY change DESC, id)
                     AS INTEGER) AS position FROM m)
SELECT load_date, position, id, prev_rank, cur_rank, change FROM k WHERE position <= 10
"""

SUPPLY_CHANGES_SQL = """
SELECT id, min(load_date) AS first_day, max(load_date) AS last_day,
       arg_min(circulating_supply, load_date) AS first_supply,
       arg_max(circulating_supply, load_date) AS last_supply,
       CAST(arg_max(circulating_supply, load_date) AS DOUBLE)
         / CAST(arg_min(circulating_supply, load_date) AS DOUBLE) - 1 AS growth
FROM market_snapshots WHERE circulating_supply > 0 GROUP BY id HAVING count(*) >= 2
"""

COIN_LIFETIME_SUMMARY_SQL = """
WITH c AS (SELECT id, min(load_date) AS first_day, max(load_date) AS last_day,
                  count(*) AS snapshots FROM market_snapshots GROUP BY id)
SELECT c.id, first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS span_days,
       snapshots, a.current_price AS first_price, b.current_price AS last_price,
       last_day = (SELECT max(load_date) FROM market_snapshots) AS active
FROM c JOIN market_snapshots a ON a.id = c.id AND a.load_date = c.first_day
       JOIN market_snapshots b ON b.id = c.id AND b.load_date = c.last_day
"""

WEEKLY_MARKET_SUMMARY_SQL = """
WITH s AS (SELECT *, CAST(date_trunc('week', load_date) AS DATE) AS week FROM market_snapshots),
f AS (SELECT id, CAST(date_trunc('week', min(load_date)) AS DATE) AS week
      FROM market_snapshots GROUP BY id),
d AS (SELECT week, load_date, sum(CAST(market_cap AS DOUBLE)) AS cap FROM s GROUP BY 1, 2)
SELECT w.week, w.days, w.coins, coalesce(n.new_coins, 0) AS new_coins, c.avg_total_market_cap
FROM (SELECT week, count(DISTINCT load_date) AS days, count(DISTINCT id) AS coins
      FROM s GROUP BY week) w
LEFT JOIN (SELECT week, count(*) AS new_coins FROM f GROUP BY week) n USING (week)
LEFT JOIN (SELECT week, avg(cap) AS avg_total_market_cap FROM d GROUP BY week) c USING (week)
"""

LOG_RETURNS_SQL = """
SELECT id, load_date, ln(CAST(current_price AS DOUBLE) / CAST(pp AS DOUBLE)) AS log_return
FROM (SELECT id, load_date, current_price,
             lag(load_date) OVER w AS pd, lag(current_price) OVER w AS pp
      FROM market_snapshots WINDOW w AS (PARTITION BY id ORDER BY load_date))
WHERE pd = load_date - 1 AND current_price > 0 AND pp > 0
"""

ROLLING_VOLATILITY_30D_SQL = f"""
WITH r AS ({LOG_RETURNS_SQL})
SELECT load_date, id, returns, CASE WHEN returns >= 10 THEN sd END AS volatility
FROM (SELECT load_date, id,
             count(log_return) OVER w AS returns, stddev_samp(log_return) OVER w AS sd
      FROM r WINDOW w AS (PARTITION BY id ORDER BY load_date
                          RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW))
"""

MOVING_AVERAGE_CROSSOVERS_SQL = """
WITH p AS (SELECT id, load_date, current_price FROM market_snapshots
           WHERE current_price IS NOT NULL),
s AS (SELECT id, load_date,
        CASE WHEN count(*) OVER w7 = 7 THEN avg(current_price) OVER w7 END AS s,
        CASE WHEN count(*) OVER w30 = 30 THEN avg(current_price) OVER w30 END AS l
      FROM p WINDOW w7 AS (PARTITION BY id ORDER BY load_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
                    w30 AS (PARTITION BY id ORDER BY load_date
                            ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
q AS (SELECT *, lag(s) OVER w AS ps, lag(l) OVER w AS pl FROM s
      WINDOW w AS (PARTITION BY id ORDER BY load_date))
SELECT load_date, id, CAST(s AS DOUBLE) AS sma7, CAST(l AS DOUBLE) AS sma30,
       CASE WHEN ps <= pl AND s > l THEN 'up' ELSE 'down' END AS direction
FROM q WHERE s IS NOT NULL AND l IS NOT NULL AND ps IS NOT NULL AND pl IS NOT NULL
  AND ((ps <= pl AND s > l) OR (ps >= pl AND s < l))
"""

VOLUME_SPIKES_SQL = """
WITH v AS (SELECT id, load_date, total_volume,
             count(*) OVER w AS n, median(CAST(total_volume AS DOUBLE)) OVER w AS baseline
           FROM market_snapshots WHERE total_volume IS NOT NULL
           WINDOW w AS (PARTITION BY id ORDER BY load_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT load_date, id, total_volume, baseline, CAST(total_volume AS DOUBLE) / baseline AS ratio
FROM v WHERE n >= 7 AND baseline > 0 AND CAST(total_volume AS DOUBLE) > 5 * baseline
"""

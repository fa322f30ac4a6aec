"""Staging: from the raw layer to the typed table keyed by ``(load_date, id)``.

Raw columns are renamed (lower case, '.' -> '_') and cast to the 34 staging
columns. A pending day is staged whole or not at all: a NULL id, an id
twice, an uncastable value or an unknown column rejects it. Checks aggregate
per (day, id) with map-side partial aggregation, and only the list of days
ever reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart import schemas
from marketmart.functions import casts
from marketmart.functions.naming import staging_name
from marketmart.session import ensure_session, shared_dir
from marketmart.sources import layers, load_log, tables

# Audit time stamped on rows cast outside a real load.
FIXED_INSERTED_AT = dt.datetime(2026, 2, 1, 5, 0, 0)


class ColumnMappingError(ValueError):
    """Raw columns that do not map one-to-one onto staging columns."""


def column_mapping(raw_columns: list[str]) -> list[tuple[int, str, str, str]]:
    """``(position, raw_name, staging_name, status)`` for each raw column."""
    names = [staging_name(c) for c in raw_columns]
    counts: dict[str, int] = {}
    for n in names:
        counts[n] = counts.get(n, 0) + 1
    known = set(schemas.STAGING_COLUMNS)
    out = []
    for i, (raw, name) in enumerate(zip(raw_columns, names), start=1):
        status = "collision" if counts[name] > 1 else "mapped" if name in known else "unknown"
        out.append((i, raw, name, status))
    return out


def raw_column_mapping(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """The mapping of a raw table's columns, read from its schema only."""
    schema = "position int, raw_name string, staging_name string, status string"
    return spark.createDataFrame(column_mapping(raw.columns), schema)


def _renamed(raw: DataFrame) -> tuple[dict[str, Column], list[str]]:
    """Staging name -> raw column, and the problems found in the mapping."""
    mapping = column_mapping(raw.columns)
    problems = [f"{raw_name} ({status})" for _, raw_name, _, status in mapping
                if status != "mapped"]
    cols = {name: raw[f"`{raw_name}`"] for _, raw_name, name, status in mapping
            if status == "mapped"}
    return cols, problems


def cast_to_staging(spark: SparkSession, raw: DataFrame, inserted_at: Column,
                    strict: bool = True, keep_raw: bool = False) -> DataFrame:
    """Raw rows as the 34 typed staging columns.

    Measures become the DECIMAL(38,18) of the double's shortest round-trip
    text, ``market_cap_rank`` is rounded half away from zero to INT, ISO text
    becomes TIMESTAMP_NTZ, ``load_date`` a DATE, ``roi`` stays NULL and absent
    columns are NULL. ``strict`` raises on an uncastable value; otherwise the
    row gets ``_bad = true`` and the value NULL. ``keep_raw`` adds the raw row as
    the struct ``_raw``.
    """
    cols, problems = _renamed(raw)
    if problems and strict:
        raise ColumnMappingError("raw columns without a staging column: " + ", ".join(problems))
    types = {f.name: f.dataType for f in raw.schema.fields}
    raw_type = {name: types[raw_name] for _, raw_name, name, status in
                column_mapping(raw.columns) if status == "mapped"}

    doubles = {n: c for n, c in cols.items()
               if n in schemas.MEASURE_KEYS + ["roi_times", "roi_percentage"]
               and isinstance(raw_type[n], (T.DoubleType, T.FloatType))}
    texts = casts.double_columns_as_text(spark, doubles) if doubles else {}

    out: dict[str, Column] = {}
    bad_flags: list[Column] = []
    for name in schemas.STAGING_COLUMNS:
        target = schemas.STAGING_SCHEMA[name].dataType
        if name == "inserted_at":
            out[name] = inserted_at.cast("timestamp_ntz")
            continue
        if name == "roi":
            out[name] = F.lit(None).cast("int")
            continue
        if name not in cols:
            out[name] = F.lit(None).cast(target)
            continue
        src = cols[name]
        if name in texts:
            value = casts.text_to_decimal(texts[name], strict)
        elif name == "market_cap_rank" and isinstance(raw_type[name], (T.DoubleType, T.FloatType)):
            value = casts.rank_to_int(src, strict)
        elif isinstance(target, T.TimestampNTZType):
            value = casts.iso_to_timestamp(src, strict)
        else:
            value = src.cast(target) if strict else src.try_cast(target)
        out[name] = value
        if not strict:
            bad_flags.append(src.isNotNull() & value.isNull())
    result = [out[n].alias(n) for n in schemas.STAGING_COLUMNS]
    if not strict:
        bad = F.lit(bool(problems))
        for flag in bad_flags:
            bad = bad | flag
        result.append(bad.alias("_bad"))
    if keep_raw:
        result.append(F.struct(*[raw[f"`{c}`"] for c in raw.columns]).alias("_raw"))
    return raw.select(*result)


def typed_raw_rows(spark: SparkSession, raw: DataFrame,
                   inserted_at: dt.datetime = FIXED_INSERTED_AT) -> DataFrame:
    """Every raw row cast to the staging columns, without checks or writing."""
    return cast_to_staging(spark, raw, F.lit(inserted_at).cast("timestamp_ntz"), strict=True)


def raw_days(raw: DataFrame) -> DataFrame:
    """Raw rows with ``load_date`` read as DATE."""
    return raw.withColumn("load_date", F.col("load_date").cast("date"))


def staged_days(staging: DataFrame) -> DataFrame:
    return staging.select("load_date").distinct()


def pending_load_dates(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Raw days with no staging rows, and their raw row counts."""
    counts = raw_days(raw).groupBy("load_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    return counts.join(staged_days(staging), "load_date", "left_anti")


def staging_key_violations(raw: DataFrame, staging: DataFrame,
                           days: list[dt.date] | None = None) -> DataFrame:
    """Why raw days would fail the staging key.

    ``null_id`` once per day with NULL ids, ``repeated`` per (day, id) seen
    more than once, ``already_staged`` per (day, id) also in staging. Staging
    is read only for the raw days (``days``, when given, prunes partitions).
    """
    keys = (raw_days(raw).groupBy("load_date", "id")
            .agg(F.count(F.lit(1)).alias("rows")))
    null_ids = keys.where(F.col("id").isNull()).select(
        "load_date", "id", F.lit("null_id").alias("kind"), "rows")
    repeated = keys.where(F.col("id").isNotNull() & (F.col("rows") > 1)).select(
        "load_date", "id", F.lit("repeated").alias("kind"), "rows")
    stored = staging.select("load_date", "id")
    if days is not None:
        stored = stored.where(F.col("load_date").isin(days))
    already = (keys.where(F.col("id").isNotNull())
               .join(stored.distinct(), ["load_date", "id"], "left_semi")
               .select("load_date", "id", F.lit("already_staged").alias("kind"), "rows"))
    return null_ids.unionByName(repeated).unionByName(already)


def missing_load_days(spark: SparkSession, raw: DataFrame, staging: DataFrame,
                      first: dt.date, last: dt.date) -> DataFrame:
    """Calendar days in ``[first, last]`` with no row in a layer."""
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY")))
        .alias("load_date"))
    raw_present = raw_days(raw).select("load_date").distinct()
    stg_present = staged_days(staging)
    missing_raw = calendar.join(raw_present, "load_date", "left_anti").select(
        F.lit("raw").alias("layer"), "load_date")
    missing_stg = calendar.join(stg_present, "load_date", "left_anti").select(
        F.lit("staging").alias("layer"), "load_date")
    return missing_raw.unionByName(missing_stg)


def require_days_present(spark: SparkSession, df: DataFrame, days: list[dt.date],
                         layer: str) -> None:
    """Raise ``ValueError`` before any write when a requested day has no rows."""
    if not days:
        return
    wanted = spark.createDataFrame([(d,) for d in days], "load_date date")
    present = df.select(F.col("load_date").cast("date").alias("load_date")).where(
        F.col("load_date").isin(days)).distinct()
    missing = sorted(r.load_date for r in wanted.join(present, "load_date", "left_anti").collect())
    if missing:
        raise ValueError(f"no {layer} rows for days: {', '.join(map(str, missing))}")


def raw_staging_reconciliation(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Per load day: raw rows, distinct raw ids and staged rows, with a status."""
    r = raw_days(raw).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("id").alias("raw_keys"))
    s = staging.groupBy("load_date").agg(F.count(F.lit(1)).alias("staged_rows"))
    both = r.join(s, "load_date", "full_outer")
    raw_rows = F.coalesce("raw_rows", F.lit(0)).cast("bigint")
    raw_keys = F.coalesce("raw_keys", F.lit(0)).cast("bigint")
    staged = F.coalesce("staged_rows", F.lit(0)).cast("bigint")
    status = (F.when(staged == 0, "pending").when(raw_rows == 0, "no_raw")
              .when((raw_rows == raw_keys) & (raw_keys == staged), "match")
              .otherwise("diverged"))
    return both.select("load_date", raw_rows.alias("raw_rows"), raw_keys.alias("raw_keys"),
                       staged.alias("staged_rows"), status.alias("status"))


def layer_freshness(payloads: DataFrame, raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Newest day, number of days and last arrival of each layer."""
    from marketmart.functions.dates import logical_load_date

    p = payloads.select(logical_load_date(F.col("fetched_at")).alias("load_date"),
                        F.col("fetched_at").alias("arrival"))
    r = raw.select(F.col("load_date").cast("date").alias("load_date"),
                   F.lit(None).cast("timestamp_ntz").alias("arrival"))
    s = staging.select("load_date", F.col("inserted_at").alias("arrival"))

    def summary(df: DataFrame, layer: str) -> DataFrame:
        return df.agg(F.max("load_date").alias("latest_day"),
                      F.count_distinct("load_date").alias("days"),
                      F.max("arrival").alias("last_arrival")).select(
            F.lit(layer).alias("layer"), "latest_day", "days", "last_arrival")

    return summary(p, "payloads").unionByName(summary(r, "raw")).unionByName(summary(s, "staging"))


def repeated_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows identical in every column that occur more than once."""
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select("load_date", "id", "copies")


# Staging loads ---------------------------------------------------------------

def day_verdicts(typed: DataFrame) -> DataFrame:
    """Per day of cast rows (with ``_bad``): row count, acceptance and reason.

    A day is rejected for a NULL id, an id seen twice or an uncastable value, and
    ``reason`` names the first of these that applies.
    The per-(day, id) counts are combined map-side before the shuffle.
    """
    per_key = typed.groupBy("load_date", "id").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or("_bad").alias("bad"))
    per_day = per_key.groupBy("load_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.bool_or(F.col("id").isNull()).alias("null_id"),
        F.bool_or(F.col("id").isNotNull() & (F.col("n") > 1)).alias("repeated"),
        F.bool_or("bad").alias("bad"))
    reason = (F.when(F.col("null_id"), "null_id").when(F.col("repeated"), "repeated_id")
              .when(F.col("bad"), "bad_value"))
    return per_day.select("load_date", "rows", reason.isNull().alias("accepted"), reason.alias("reason"))


def stage_days(spark: SparkSession, raw: DataFrame, staging_root: str, days: list[dt.date],
               inserted_at: dt.datetime) -> DataFrame:
    """Judge the given raw days whole, stage the accepted ones, return the report.

    The rows are cast once and kept, then judged and written from there. The
    days belong to this load: whatever staging holds of them is replaced, or
    cleared when the day is rejected. The load log names the days before they
    are written, so the next load repairs what a crash leaves half-written.
    """
    if not days:
        return spark.createDataFrame([],
                                     "load_date date, accepted boolean, rows bigint, appended bigint, reason string")
    shared_dir(spark)
    stamp = F.lit(inserted_at).cast("timestamp_ntz")
    typed = cast_to_staging(spark, raw.where(F.col("load_date").cast("date").isin(days)), stamp,
                            strict=False).checkpoint()
    verdicts = day_verdicts(typed).checkpoint()
    outcome = {r.load_date: r.accepted for r in verdicts.collect()}
    accepted = sorted(d for d, ok in outcome.items() if ok)
    rejected = sorted(d for d, ok in outcome.items() if not ok)
    if accepted:
        load_log.write_entries(verdicts.where("accepted"), staging_root, "started")
        layers.write_staging_days(typed.where(F.col("load_date").isin(accepted)), staging_root)
    if rejected:
        held = layers.read_staging(spark, staging_root).where(F.col("load_date").isin(rejected))
        layers.clear_staging_days(spark, staging_root, [r.load_date for r in staged_days(held).collect()])
    load_log.write_entries(verdicts, staging_root, "staged")
    return verdicts.select("load_date", "accepted", "rows",
                           F.when(F.col("accepted"), F.col("rows")).otherwise(0).cast("bigint").alias("appended"),
                           "reason")


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def pending_days(spark: SparkSession, raw: DataFrame, staging_root: str) -> list[dt.date]:
    """Raw days without staging rows, and those that an earlier load left unfinished."""
    unfinished = load_log.unfinished_days(spark, staging_root)
    staging = layers.read_staging(spark, staging_root).where(~F.col("load_date").isin(unfinished))
    return sorted(r.load_date for r in pending_load_dates(raw, staging).select("load_date").collect())


def stage_pending_days(spark: SparkSession, raw: DataFrame, staging_root: str,
                       inserted_at: dt.datetime | None = None) -> DataFrame:
    """Stage every pending raw day and say why any was rejected."""
    ensure_session(spark)
    return stage_days(spark, raw, staging_root, pending_days(spark, raw, staging_root), inserted_at or utc_now())


def stage_raw_days(spark: SparkSession, raw: DataFrame, staging_root: str,
                   inserted_at: dt.datetime | None = None) -> DataFrame:
    """:func:`stage_pending_days` without the reasons."""
    return stage_pending_days(spark, raw, staging_root, inserted_at).drop("reason")


def stage_named_days(spark: SparkSession, raw: DataFrame, staging_root: str,
                     days: list[dt.date], inserted_at: dt.datetime | None = None) -> DataFrame:
    """Stage exactly the named days; fail before writing if one is missing
    from raw or already staged."""
    ensure_session(spark)
    inserted_at = inserted_at or utc_now()
    days = sorted(set(days))
    require_days_present(spark, raw, days, "raw")
    staging = layers.read_staging(spark, staging_root)
    unfinished = load_log.unfinished_days(spark, staging_root)
    staged = sorted(r.load_date for r in staged_days(staging.where(F.col("load_date").isin(days))).collect()
                    if r.load_date not in unfinished)
    if staged:
        raise ValueError(f"days already staged: {', '.join(map(str, staged))}")
    return stage_days(spark, raw, staging_root, days, inserted_at).drop("reason")


def date_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


# Queries over a table root -------------------------------------------------

def raw_column_mapping_query(spark: SparkSession, root: str) -> DataFrame:
    ensure_session(spark)
    return raw_column_mapping(spark, tables.raw_markets(spark, root))


def typed_raw_rows_query(spark: SparkSession, root: str) -> DataFrame:
    ensure_session(spark)
    return typed_raw_rows(spark, tables.raw_markets(spark, root))


def staging_key_violations_query(spark: SparkSession, root: str) -> DataFrame:
    ensure_session(spark)
    raw = tables.raw_markets(spark, root)
    return staging_key_violations(raw, tables.snapshots(spark, root))


def pending_load_dates_query(spark: SparkSession, root: str) -> DataFrame:
    ensure_session(spark)
    return pending_load_dates(tables.raw_markets(spark, root), tables.snapshots(spark, root))


def missing_load_days_query(spark: SparkSession, root: str,
                            first: dt.date = dt.date(2025, 11, 1),
                            last: dt.date = dt.date(2026, 1, 31)) -> DataFrame:
    ensure_session(spark)
    return missing_load_days(spark, tables.raw_markets(spark, root),
                             tables.snapshots(spark, root), first, last)


def raw_staging_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    ensure_session(spark)
    return raw_staging_reconciliation(tables.raw_markets(spark, root),
                                      tables.snapshots(spark, root))


def layer_freshness_query(spark: SparkSession, root: str) -> DataFrame:
    ensure_session(spark)
    return layer_freshness(tables.payloads(spark, root), tables.raw_markets(spark, root),
                           tables.snapshots(spark, root))


def repeated_raw_rows_query(spark: SparkSession, root: str) -> DataFrame:
    ensure_session(spark)
    return repeated_raw_rows(tables.raw_markets(spark, root))


PENDING_LOAD_DATES_SQL = """
SELECT CAST(load_date AS DATE) AS load_date, count(*) AS raw_rows
FROM raw_markets
WHERE CAST(load_date AS DATE) NOT IN (SELECT load_date FROM market_snapshots)
GROUP BY 1
"""

STAGING_KEY_VIOLATIONS_SQL = """
WITH k AS (SELECT CAST(load_date AS DATE) AS load_date, id, count(*) AS rows
           FROM raw_markets GROUP BY 1, 2)
SELECT load_date, id, 'null_id' AS kind, rows FROM k WHERE id IS NULL
UNION ALL
SELECT load_date, id, 'repeated', rows FROM k WHERE id IS NOT NULL AND rows > 1
UNION ALL
SELECT k.load_date, k.id, 'already_staged', k.rows FROM k
WHERE EXISTS (SELECT 1 FROM market_snapshots s WHERE s.load_date = k.load_date AND s.id = k.id)
"""

MISSING_LOAD_DAYS_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS load_date
             FROM generate_series(DATE '2025-11-01', DATE '2026-01-31', INTERVAL 1 DAY) t(d))
SELECT 'raw' AS layer, load_date FROM cal
WHERE load_date NOT IN (SELECT CAST(load_date AS DATE) FROM raw_markets)
UNION ALL
SELECT 'staging', load_date FROM cal
WHERE load_date NOT IN (SELECT load_date FROM market_snapshots)
"""

RAW_STAGING_RECONCILIATION_SQL = """
WITH r AS (SELECT CAST(load_date AS DATE) AS load_date, count(*) AS raw_rows,
                  count(DISTINCT id) AS raw_keys FROM raw_markets GROUP BY 1),
s AS (SELECT load_date, count(*) AS staged_rows FROM market_snapshots GROUP BY 1),
j AS (SELECT coalesce(r.load_date, s.load_date) AS load_date,
             coalesce(raw_rows, 0) AS raw_rows, coalesce(raw_keys, 0) AS raw_keys,
             coalesce(staged_rows, 0) AS staged_rows
      FROM r FULL OUTER JOIN s ON r.load_date = s.load_date)
SELECT load_date, raw_rows, raw_keys, staged_rows,
       CASE WHEN staged_rows = 0 THEN 'pending' WHEN raw_rows = 0 THEN 'no_raw'
            WHEN raw_rows = raw_keys AND raw_keys = staged_rows THEN 'match'
            ELSE 'diverged' END AS status
FROM j
"""

LAYER_FRESHNESS_SQL = """
SELECT 'payloads' AS layer,
       max(CAST(CAST(fetched_at - INTERVAL 2 HOUR AS DATE) - INTERVAL 1 DAY AS DATE)) AS latest_day,
       count(DISTINCT CAST(CAST(fetched_at - INTERVAL 2 HOUR AS DATE) - INTERVAL 1 DAY AS DATE))
         AS days,
       max(fetched_at) AS last_arrival
FROM market_payloads
UNION ALL
SELECT 'raw', max(CAST(load_date AS DATE)), count(DISTINCT load_date), CAST(NULL AS TIMESTAMP)
FROM raw_markets
UNION ALL
SELECT 'staging', max(load_date), count(DISTINCT load_date), max(inserted_at)
FROM market_snapshots
"""

REPEATED_RAW_ROWS_SQL = (
    "SELECT load_date, id, count(*) AS copies FROM raw_markets GROUP BY "
    + ", ".join(schemas.RAW_COLUMNS) + " HAVING count(*) > 1"
)

"""Dimension, top-k and check counting rules on hand-built staging rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketmart import schemas
from marketmart.operators import quality
from marketmart.plans import analytics, marts

D = dt.date


def snap(day, id_, **values):
    row = {c: None for c in schemas.STAGING_COLUMNS}
    row.update(load_date=day, id=id_, inserted_at=dt.datetime(2026, 1, 1))
    row.update(values)
    return tuple(row[c] for c in schemas.STAGING_COLUMNS)


def staging_df(spark, rows):
    return spark.createDataFrame(rows, schemas.STAGING_SCHEMA)


def test_check_counting_rules(spark):
    view = spark.createDataFrame([(None, D(2026, 1, 1)), (None, D(2026, 1, 1)),
                                  ("x", D(2026, 1, 1)), ("x", D(2026, 1, 2)),
                                  ("x", D(2026, 1, 3))], "coin_id string, load_date date")
    assert quality.check_not_null(view, "coin_id").count() == 2
    unique = quality.check_unique(view, "coin_id").collect()
    assert [(r.coin_id, r["count"]) for r in unique] == [("x", 3)]
    assert quality.check_unique_combination(view, ["coin_id", "load_date"]).count() == 1
    parent = spark.createDataFrame([("y",)], "coin_id string")
    missing = quality.check_relationships(view, "coin_id", parent, "coin_id").collect()
    assert [(r.coin_id, r["count"]) for r in missing] == [("x", 3)]


def test_incremental_marts_equal_full_build(spark, workdir):
    since = dt.datetime(2026, 1, 10)
    rows = [snap(D(2026, 1, 5), "a", name="A5", inserted_at=dt.datetime(2026, 1, 6)),
            snap(D(2026, 1, 6), "b", name="B6", inserted_at=dt.datetime(2026, 1, 7)),
            snap(D(2026, 1, 4), "a", name="A4", inserted_at=dt.datetime(2026, 1, 20)),
            snap(D(2026, 1, 7), "b", name="B7", inserted_at=dt.datetime(2026, 1, 20)),
            snap(D(2026, 1, 7), "c", name="C7", inserted_at=dt.datetime(2026, 1, 20))]
    df = staging_df(spark, rows)
    dim_path, fct_path = f"{workdir}/dim", f"{workdir}/fct"
    marts.write_dim_table(spark, df.where(F.col("inserted_at") <= since), dim_path)
    marts.merge_dim_coin(spark, df, dim_path, since)
    got = sorted((r.coin_id, r.name) for r in marts.read_dim_table(spark, dim_path).collect())
    assert got == [("a", "A5"), ("b", "B7"), ("c", "C7")]
    assert marts.merge_dim_coin(spark, df, dim_path, since) == 0
    marts.write_fact_table(spark, df.where(F.col("inserted_at") <= since), fct_path)
    days = marts.refresh_fact_days(spark, df, fct_path, since)
    assert days == [D(2026, 1, 4), D(2026, 1, 7)]
    assert marts.read_fact(spark, fct_path).count() == 5
    assert marts.refresh_fact_days(spark, df, fct_path, since) == []


def test_since_never_skips_rows_after_the_watermark(spark, workdir):
    rows = [snap(D(2026, 1, d), "a", inserted_at=dt.datetime(2026, 1, d)) for d in (1, 2, 3)]
    df = staging_df(spark, rows)
    dim_path = f"{workdir}/dim"
    marts.write_dim_table(spark, df.limit(0), dim_path)
    marts.merge_dim_coin(spark, df.where("load_date = '2026-01-01'"), dim_path, dt.datetime(2025, 1, 1))
    marts.merge_dim_coin(spark, df, dim_path, dt.datetime(2026, 1, 9))
    assert spark.read.parquet(dim_path).select("as_of").first()[0] == D(2026, 1, 3)


def test_market_cap_bands_are_exact(spark):
    caps = ["1000", "999.99", "1", "0.999999999999999999", "0.000000000000000001", "0", None]
    df = staging_df(spark, [snap(D(2026, 1, 1), str(i), market_cap=c and Decimal(c)) for i, c in enumerate(caps)])
    got = {r.band: r.band_market_cap for r in analytics.market_cap_distribution(df).collect()}
    assert got == {3: Decimal("1000"), 2: Decimal("999.99"), 0: Decimal("1"), -1: Decimal(caps[3]), -18: Decimal(caps[4])}

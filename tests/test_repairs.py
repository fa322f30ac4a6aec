"""Repairs of staged days, the lasting load log and the published catalog."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketmart import schemas
from marketmart.plans import analytics, catalog, jobs, marts, repairs, staging
from marketmart.sources import layers, load_log, tables
from tests.test_staging import NOW, raw_df, raw_row

LATER = NOW + dt.timedelta(days=1)


def stage(spark, rows, root):
    layers.append_staging(staging.typed_raw_rows(spark, raw_df(spark, rows), NOW), root)


def stored(spark, root):
    return {(r.load_date.day, r.id): (r.current_price and float(r.current_price), r.inserted_at)
            for r in layers.read_staging(spark, root).collect()}


def test_short_days_get_only_their_missing_rows(spark, workdir):
    root = f"{workdir}/staging"
    stage(spark, [raw_row("2026-01-25", "a", 1.0), raw_row("2026-01-25", "gone", 9.0),
                  raw_row("2026-01-26", "a"), raw_row("2026-01-27", "a"), raw_row("2026-01-28", "a")], root)
    raw = raw_df(spark, [raw_row("2026-01-25", "a", 2.0), raw_row("2026-01-25", "b", 3.0),
                         raw_row("2026-01-26", "a"), raw_row("2026-01-26", "b"), raw_row("2026-01-26", "b"),
                         raw_row("2026-01-27", "a"), raw_row("2026-01-27", None), raw_row("2026-01-29", "a")])
    report = lambda: {r.load_date.day: tuple(r)[1:]
                      for r in repairs.repair_partial_days(spark, raw, root, LATER).collect()}
    assert report() == {25: (1, 1, 3, "repaired"), 26: (1, 0, 1, "rejected"), 27: (0, 0, 1, "complete")}
    rows = stored(spark, root)
    assert rows[25, "a"] == (1.0, NOW) and rows[25, "b"] == (3.0, LATER) and (25, "gone") in rows
    assert report()[25] == (0, 0, 3, "complete") and stored(spark, root) == rows


def test_rejected_days_are_staged_without_their_unusable_rows(spark, workdir):
    root, side = f"{workdir}/staging", f"{workdir}/aside"
    raw = raw_df(spark, [raw_row("2026-01-25", "a", 1.0), raw_row("2026-01-25", "a", 1.0),
                         raw_row("2026-01-25", "b", 1.0), raw_row("2026-01-25", "b", 2.0),
                         raw_row("2026-01-25", None, 5.0), raw_row("2026-01-25", "c", 1e21),
                         raw_row("2026-01-26", "a"), raw_row("2026-01-27", None)])
    staging.stage_raw_days(spark, raw, root, NOW)
    rescue = lambda: {r.load_date.day: tuple(r)[1:]
                      for r in repairs.rescue_rejected_days(spark, raw, root, side, LATER).collect()}
    assert rescue() == {25: (6, 1, 4, 1), 27: (1, 0, 1, 0)}
    assert stored(spark, root) == {(25, "a"): (1.0, LATER), (26, "a"): stored(spark, root)[26, "a"]}
    aside = spark.read.parquet(side)
    assert sorted((r.reason, r.row.current_price) for r in aside.where("day(load_date) = 25").collect()) == [
        ("bad_value", 1e21), ("null_id", 5.0), ("repeated_id", 1.0), ("repeated_id", 2.0)]
    # Only the day that has nothing usable is still pending.
    assert rescue() == {27: (1, 0, 1, 0)}
    assert spark.read.parquet(side).count() == 5


def staging_table(spark, rows, workdir):
    """A staging table in the catalog that holds ``rows``."""
    stage(spark, rows, f"{workdir}/staging/repaired_snapshots")
    return layers.create_layers(spark, workdir, reset=True, staging_table="repaired_snapshots")


def in_table(spark, table):
    return {(r.load_date.day, r.id): (r.current_price and float(r.current_price), r.inserted_at)
            for r in spark.table(table).collect()}


def test_corrected_days_replace_what_was_staged(spark, workdir):
    table = staging_table(spark, [
        raw_row("2026-01-25", "a", 1.0), raw_row("2026-01-25", "gone"), raw_row("2026-01-26", "a", None),
        raw_row("2026-01-27", "a", 1.0), raw_row("2026-01-28", "a")], workdir)
    raw = raw_df(spark, [raw_row("2026-01-25", "a", 2.0), raw_row("2026-01-25", "b"), raw_row("2026-01-26", "a", None),
                         raw_row("2026-01-27", "a", 2.0), raw_row("2026-01-27", None), raw_row("2026-01-29", "a")])
    restage = lambda: {r.load_date.day: tuple(r)[1:]
                       for r in repairs.restage_corrected_days(spark, raw, table, inserted_at=LATER).collect()}
    assert restage() == {25: (True, 1, 1, 1), 26: (True, 0, 0, 0), 27: (False, 0, 0, 0)}
    rows = in_table(spark, table)
    assert set(rows) == {(25, "a"), (25, "b"), (26, "a"), (27, "a"), (28, "a")}
    assert rows[25, "a"] == (2.0, LATER) and rows[26, "a"][1] == NOW and rows[27, "a"] == (1.0, NOW)
    assert restage()[25] == (True, 0, 0, 0) and in_table(spark, table) == rows
    # Days that loads add to the folder show up, and replaced days keep their new place.
    stage(spark, [raw_row("2026-01-30", "a")], f"{workdir}/staging/repaired_snapshots")
    layers.register_staged_days(spark, table)
    assert set(in_table(spark, table)) == set(rows) | {(30, "a")} and in_table(spark, table)[25, "a"] == (2.0, LATER)


@pytest.mark.parametrize("switched", [0, 1])
def test_a_stop_while_days_are_replaced_leaves_each_whole(spark, workdir, monkeypatch, switched):
    days = ["2026-01-25", "2026-01-26"]
    table = staging_table(spark, [raw_row(d, i, 1.0) for d in days for i in "ab"], workdir)
    raw = raw_df(spark, [raw_row(d, i, 2.0) for d in days for i in "bc"])
    with monkeypatch.context() as stopped:
        point_day, left = layers.point_day, [None] * switched

        def point_or_stop(*args):
            left.pop()  # raises when it is empty
            point_day(*args)

        stopped.setattr(layers, "point_day", point_or_stop)
        with pytest.raises(IndexError):
            repairs.restage_corrected_days(spark, raw, table)
    old, new = {("a", 1.0), ("b", 1.0)}, {("b", 2.0), ("c", 2.0)}
    held = lambda day: {(i, price) for (d, i), (price, _) in in_table(spark, table).items() if d == day}
    assert [held(25), held(26)] == [new if switched else old, old]
    repairs.restage_corrected_days(spark, raw, table)
    assert [held(25), held(26)] == [new, new]


def test_a_day_lost_while_it_was_staged_comes_back(spark, workdir):
    root = f"{workdir}/staging"
    stage(spark, [raw_row("2026-01-26", "a")], root)
    started = spark.createDataFrame([(dt.date(2026, 1, 25), True, 1)], "load_date date, accepted boolean, rows bigint")
    load_log.write_entries(started, root, "started")
    raw = raw_df(spark, [raw_row("2026-01-25", "a"), raw_row("2026-01-26", "a")])
    staging.stage_raw_days(spark, raw, root)
    assert set(stored(spark, root)) == {(25, "a"), (26, "a")}
    assert load_log.unfinished_days(spark, root) == []


def test_rebuilds_drop_days_that_are_gone(spark, workdir):
    """Whatever the session does with partitions that get no rows."""
    two = staging.typed_raw_rows(spark, raw_df(spark, [raw_row("2026-01-25", "a"), raw_row("2026-01-26", "a")]), NOW)
    one = two.where("day(load_date) = 26")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for rows in (two, one):
            catalog.publish_warehouse(spark, rows, workdir)
            layers.seed_staging(rows, f"{workdir}/flat")
            marts.build_market_marts(spark, f"{workdir}/flat", f"{workdir}/marts")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.table("marts.fct_market_daily").count() == spark.table(catalog.STAGING_TABLE).count() == 1
    assert marts.read_fact(spark, f"{workdir}/marts/fct_market_daily").count() == 1


def test_load_log_keeps_every_run_with_reasons(spark, workdir):
    at = dt.datetime(2026, 1, 27, 5)
    payloads = spark.createDataFrame(
        [(1, at, "markets", "p1", 200, '[{"id": "a"}]'), (2, at + dt.timedelta(days=1), "markets", "p1", 200, "[]"),
         (3, at + dt.timedelta(days=1), "markets", "p2", None, None)], schemas.PAYLOADS_SCHEMA)
    raw = raw_df(spark, [raw_row("2026-01-25", "a"), raw_row("2026-01-26", "a"), raw_row("2026-01-26", "a"),
                         raw_row("2026-01-27", "a", math.inf)])
    log = f"{workdir}/log"
    run = lambda: {(r.layer, r.load_date.day): (r.accepted, r.rows, r.reason) for r in jobs.load_with_log(
        spark, payloads, raw, f"{workdir}/raw", f"{workdir}/staging", log).collect()}
    landed = {("raw", 26): (True, 1, None), ("raw", 27): (False, 0, "no_response")}
    rejected = {("staging", 26): (False, 0, "repeated_id"), ("staging", 27): (False, 0, "bad_value")}
    assert run() == landed | rejected | {("staging", 25): (True, 1, None)}
    assert run() == landed | rejected
    assert load_log.read_day_log(spark, log).count() == 9


def test_volatility_forecast_uses_no_later_rows_and_beats_a_constant(spark, data_root):
    snaps = tables.snapshots(spark, f"{data_root}/sf0.01")
    rows = analytics.volatility_forecast(snaps).collect()
    newest = snaps.agg(F.max("load_date")).first()[0]
    assert {r.load_date for r in rows} <= {newest - dt.timedelta(days=i) for i in range(-1, 14)}
    earlier = {(r.load_date, r.id): r.forecast for r in
               analytics.volatility_forecast(snaps.where(F.col("load_date") < newest)).collect()}
    common = [r for r in rows if (r.load_date, r.id) in earlier]
    assert common and all(r.forecast == earlier[r.load_date, r.id] for r in common)
    constant = (analytics.log_returns(snaps.where(F.col("load_date") < newest - dt.timedelta(days=13)))
                .agg(F.median(F.abs("log_return"))).first()[0])
    judged = [r for r in rows if r.actual is not None]
    assert sum(abs(r.forecast - r.actual) for r in judged) <= 0.95 * sum(abs(constant - r.actual) for r in judged)

"""Stored results that are brought up to date: data checks and distinct-count sketches per day."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from marketmart.plans import marts, quality_history, sketches
from marketmart.sources import tables
from tests.conftest import duck, same_rows

SINCE = dt.datetime(2025, 12, 20)


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01"])
def test_quality_history_equals_checks_of_all_rows(spark, data_root, workdir, table):
    snaps = tables.snapshots(spark, f"{data_root}/{table}")
    quality_history.refresh_quality_history(spark, snaps.where(F.col("inserted_at") <= F.lit(SINCE)), workdir)
    found = quality_history.refresh_quality_history(spark, snaps, workdir).collect()
    assert same_rows(found, duck(f"{data_root}/{table}").execute(quality_history.REFRESH_QUALITY_HISTORY_SQL).fetchall())
    total = Counter()
    for r in found:
        total[r.model, r.check_name, r.column_name] += r.failures
    report = marts.quality.quality_report(spark, marts.in_memory_models(snaps)).collect()
    assert total == {(r.model, r.check_name, r.column_name): r.failures for r in report}


def test_unchanged_days_are_not_checked_again(spark, data_root, workdir):
    snaps = tables.snapshots(spark, f"{data_root}/sf0.001")
    first = quality_history.refresh_quality_history(spark, snaps, workdir).drop("rechecked").collect()
    # Were a day without new rows read again, its lost prices would show.
    changed = snaps.withColumn("current_price", F.lit(None).cast("decimal(38,18)"))
    again = quality_history.refresh_quality_history(spark, changed, workdir)
    assert same_rows(again.drop("rechecked").collect(), first) and not again.where("rechecked").count()
    day = snaps.agg(F.min("load_date")).first()[0]
    later = F.when(F.col("load_date") == F.lit(day), F.lit(dt.datetime(2026, 3, 1))).otherwise(F.col("inserted_at"))
    again = quality_history.refresh_quality_history(spark, changed.withColumn("inserted_at", later), workdir)
    assert {r.load_date for r in again.where("rechecked").collect()} == {day, None}
    prices = {r.load_date: r.failures for r in again.where("column_name = 'price'").collect()}
    old = {r.load_date: r.failures for r in first if r.column_name == "price"}
    assert prices == old | {day: snaps.where(F.col("load_date") == F.lit(day)).count()}


def test_an_empty_staging_table_has_no_history(spark, data_root, workdir):
    none = tables.snapshots(spark, f"{data_root}/sf0.001").limit(0)
    assert quality_history.refresh_quality_history(spark, none, f"{workdir}/none").collect() == []


def test_windows_are_answered_from_stored_sketches(spark, data_root, workdir):
    snaps = tables.snapshots(spark, f"{data_root}/sf0.01")
    sketches.store_daily_coins(snaps, workdir)
    stored = sketches.read_daily_coins(spark, workdir)
    ids = {}
    for r in snaps.select("load_date", "id").collect():
        ids.setdefault(r.load_date, set()).add(r.id)
    exact = lambda first, last: len(set().union(*[i for d, i in ids.items() if first <= d <= last]))
    rows = sketches.distinct_coins_by_window(stored).collect()
    assert {(r.load_date, r.window_days) for r in rows} == {(d, w) for d in ids for w in (7, 30, 90)}
    for r in rows:
        number = exact(r.load_date - dt.timedelta(days=r.window_days - 1), r.load_date)
        assert abs(r.coins - number) <= 0.05 * number
    first, last = dt.date(2025, 11, 20), dt.date(2025, 12, 2)
    assert abs(sketches.distinct_coins_between(stored, first, last) - exact(first, last)) <= 0.05 * exact(first, last)
    assert sketches.distinct_coins_between(stored, dt.date(2000, 1, 1), dt.date(2000, 2, 1)) == 0
    # One day is stored anew; the others stay.
    day = min(ids)
    sketches.store_daily_coins(snaps.where("id < 'c'"), workdir, [day])
    stored = sketches.read_daily_coins(spark, workdir)
    counts = {r.load_date: r.coins for r in sketches.distinct_coins_by_window(stored, (1,)).collect()}
    few = len([i for i in ids[day] if i < "c"])
    assert abs(counts[day] - few) <= 0.05 * few and len(counts) == len(ids)

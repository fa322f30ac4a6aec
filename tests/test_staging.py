"""Staging casts and whole-day validation on hand-built raw rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketmart import schemas
from marketmart.plans import staging
from marketmart.sources import layers, load_log
from marketmart.streaming import loads

NOW = dt.datetime(2026, 2, 1, 5, 0, 0)


def raw_row(day, id_, price=1.0, **extra):
    row = {c: None for c in schemas.RAW_COLUMNS}
    row.update(load_date=day, id=id_, current_price=price, last_updated="2026-01-25T01:02:03.5Z")
    row.update(extra)
    return tuple(row[c] for c in schemas.RAW_COLUMNS)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_SCHEMA)


def test_shortest_text_decimal(spark):
    rows = [raw_row("2026-01-25", "a", 6.183193115020001e16, market_cap_rank=2.5),
            raw_row("2026-01-25", "b", 1.5e-25, market_cap_rank=-2.5)]
    got = {r.id: r for r in staging.typed_raw_rows(spark, raw_df(spark, rows)).collect()}
    assert got["a"].current_price == Decimal("61831931150200010")
    assert got["a"].market_cap_rank == 3 and got["b"].market_cap_rank == -3
    assert got["b"].current_price == Decimal(0)
    assert got["a"].last_updated == dt.datetime(2026, 1, 25, 1, 2, 3, 500000)
    assert got["a"].load_date == dt.date(2026, 1, 25)
    assert got["a"].inserted_at == staging.FIXED_INSERTED_AT


def test_column_mapping_collision():
    mapping = staging.column_mapping(["ROI.Times", "roi_times", "id", "Extra"])
    assert [m[3] for m in mapping] == ["collision", "collision", "mapped", "unknown"]
    assert staging.column_mapping(["ROI.Times"])[0][2:] == ("roi_times", "mapped")


def test_each_day_judged_whole(spark, workdir):
    root = f"{workdir}/staging"
    rows = [raw_row("2026-01-25", "a"), raw_row("2026-01-25", "b"),
            raw_row("2026-01-26", "a"), raw_row("2026-01-26", None),
            raw_row("2026-01-27", "a"), raw_row("2026-01-27", "a"),
            raw_row("2026-01-28", "a", float("nan")),
            raw_row("2026-01-29", "a", 1e21)]
    report = {r.load_date.day: (r.accepted, r.rows, r.appended)
              for r in staging.stage_raw_days(spark, raw_df(spark, rows), root, NOW).collect()}
    assert report == {25: (True, 2, 2), 26: (False, 2, 0), 27: (False, 2, 0),
                      28: (False, 1, 0), 29: (False, 1, 0)}
    stored = layers.read_staging(spark, root)
    assert stored.count() == 2 and stored.columns == schemas.STAGING_COLUMNS
    # Staged days are never touched again; nothing new is pending.
    again = staging.stage_raw_days(spark, raw_df(spark, rows), root, NOW).collect()
    assert sorted(r.load_date.day for r in again) == [26, 27, 28, 29]
    assert layers.read_staging(spark, root).count() == 2


def test_named_days_fail_before_writing(spark, workdir):
    root = f"{workdir}/staging"
    rows = [raw_row("2026-01-25", "a"), raw_row("2026-01-26", "a")]
    staging.stage_named_days(spark, raw_df(spark, rows), root, [dt.date(2026, 1, 25)], NOW)
    with pytest.raises(ValueError):
        staging.stage_named_days(spark, raw_df(spark, rows), root,
                                 [dt.date(2026, 1, 25), dt.date(2026, 1, 26)], NOW)
    with pytest.raises(ValueError):
        staging.stage_named_days(spark, raw_df(spark, rows), root, [dt.date(2026, 1, 24)], NOW)
    assert layers.read_staging(spark, root).count() == 1


def test_create_layers_is_idempotent(spark, workdir):
    name = layers.create_layers(spark, f"{workdir}/warehouse")
    assert layers.create_layers(spark, f"{workdir}/warehouse") == name
    assert spark.table(name).columns[:2] == ["id", "symbol"]
    assert sorted(spark.table(name).columns) == sorted(schemas.STAGING_COLUMNS)
    dbs = {r.namespace for r in spark.sql("SHOW DATABASES").collect()}
    assert {"raw", "staging", "marts", "analytics"} <= dbs
    layers.create_layers(spark, f"{workdir}/warehouse", reset=True)


def test_half_written_day_is_staged_anew(spark, workdir):
    root = f"{workdir}/staging"
    raw = raw_df(spark, [raw_row("2026-01-25", "a"), raw_row("2026-01-25", "b"), raw_row("2026-01-26", "a")])
    # What a crash leaves: the day is noted as started, and one of its two rows is there.
    verdicts = spark.createDataFrame([(dt.date(2026, 1, 25), True, 2)], "load_date date, accepted boolean, rows bigint")
    load_log.write_entries(verdicts, root, "started")
    layers.append_staging(staging.typed_raw_rows(spark, raw.where("id = 'a' and load_date = '2026-01-25'")), root)
    assert load_log.unfinished_days(spark, root) == [dt.date(2026, 1, 25)]
    staging.stage_raw_days(spark, raw, root, NOW)
    stored = layers.read_staging(spark, root)
    assert sorted((r.load_date.day, r.id) for r in stored.collect()) == [(25, "a"), (25, "b"), (26, "a")]
    assert load_log.unfinished_days(spark, root) == []
    assert staging.stage_raw_days(spark, raw, root, NOW).count() == 0


def test_load_log_keeps_rejected_days(spark, workdir):
    root = f"{workdir}/staging"
    staging.stage_raw_days(spark, raw_df(spark, [raw_row("2026-01-25", "a"), raw_row("2026-01-26", None)]), root, NOW)
    log = load_log.read_load_log(spark, root)
    assert sorted((r.load_date.day, r.state, r.rows) for r in log.collect()) == [
        (25, "staged", 1), (25, "started", 1), (26, "rejected", 1)]


def test_catalog_table_shows_staged_days(spark, workdir):
    name = layers.create_layers(spark, f"{workdir}/warehouse", staging_table="shown_snapshots")
    staging.stage_raw_days(spark, raw_df(spark, [raw_row("2026-01-25", "a")]),
                           f"{workdir}/warehouse/staging/shown_snapshots", NOW)
    layers.register_staged_days(spark, name)
    assert [(r.load_date, r.id) for r in spark.table(name).collect()] == [(dt.date(2026, 1, 25), "a")]


def test_streamed_day_may_arrive_in_parts(spark, workdir):
    root, source = f"{workdir}/staging", f"{workdir}/source"
    layers.append_staging(staging.typed_raw_rows(spark, raw_df(spark, [raw_row("2026-01-24", "old")])), root)

    def arrive(*rows):
        raw_df(spark, list(rows)).coalesce(1).write.mode("append").parquet(source)
        report = loads.stream_raw_to_staging(spark, source, root, f"{workdir}/state", f"{workdir}/progress")
        stored = layers.read_staging(spark, root).collect()
        return ({r.load_date.day: (r.accepted, r.rows, r.appended) for r in report.collect()},
                sorted((r.load_date.day, r.id) for r in stored))

    arrive(raw_row("2026-01-25", "a"), raw_row("2026-01-26", "a"), raw_row("2026-01-24", "new"))
    report, stored = arrive(raw_row("2026-01-25", "b"), raw_row("2026-01-26", "a"))
    # The second day has become invalid as a whole; the day staged by another load stays.
    assert report == {25: (True, 2, 2), 26: (False, 2, 0)}
    assert stored == [(24, "old"), (25, "a"), (25, "b")]

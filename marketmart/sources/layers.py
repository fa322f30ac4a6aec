"""The raw and staging layers as Parquet datasets partitioned by ``load_date``.

Reads apply the layer's fixed schema, so every day has the same columns and
types and a filter on ``load_date`` prunes partitions. Writes never rewrite a
day they were not given: raw days are replaced with dynamic partition
overwrite, and so are staging days that a load has to write anew.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart import schemas

MAX_RECORDS_PER_FILE = 1_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _read(spark: SparkSession, root: str, schema, columns: list[str]) -> DataFrame:
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).parquet(root).select(*columns)


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """All raw days; ``load_date`` is ``YYYY-MM-DD`` text as in the files."""
    return _read(spark, root, schemas.RAW_SCHEMA, schemas.RAW_COLUMNS)


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    """The staging table with its 34 columns in declared order."""
    return _read(spark, root, schemas.STAGING_SCHEMA, schemas.STAGING_COLUMNS)


def write_raw_days(rows: DataFrame, root: str) -> None:
    """Replace the raw days present in ``rows``; other days stay as they are."""
    (rows.select(*schemas.RAW_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("load_date").parquet(root))


def append_staging(rows: DataFrame, root: str) -> None:
    """Append typed rows to staging, one partition per load day."""
    (rows.select(*schemas.STAGING_COLUMNS).write.mode("append")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("load_date").parquet(root))


def write_staging_days(rows: DataFrame, root: str) -> None:
    """Write whole typed days to staging; what it held of these days is replaced."""
    (rows.select(*schemas.STAGING_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("load_date").parquet(root))


@contextmanager
def whole_table_overwrites(spark: SparkSession) -> Iterator[None]:
    """Overwrites inside replace whole tables, even where the session replaces only the
    partitions it gets rows for. Writes into catalog tables take this from the session alone."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def register_partitioned_table(spark: SparkSession, root: str, ddl_columns: str,
                               partition_column: str) -> str:
    """Register the Parquet folder ``root`` as a session catalog table so that
    a static ``INSERT OVERWRITE ... PARTITION`` can replace one partition."""
    name = "t_" + re.sub(r"[^0-9a-z]", "_", uuid.uuid5(uuid.NAMESPACE_URL, root).hex)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({ddl_columns}) USING parquet "
              f"PARTITIONED BY ({partition_column}) LOCATION '{root}'")
    return name


def overwrite_partition_empty(spark: SparkSession, table: str, partition_column: str,
                              value: str, data_columns: list[tuple[str, str]]) -> None:
    """Replace one partition with no rows, using Spark's static overwrite."""
    nulls = ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in data_columns)
    spark.sql(f"INSERT OVERWRITE TABLE `{table}` PARTITION ({partition_column} = '{value}') "
              f"SELECT {nulls} WHERE false")


def clear_staging_days(spark: SparkSession, root: str, days: list) -> None:
    """Leave staging without rows of the given days."""
    if not days:
        return
    columns = [(f.name, f.dataType.simpleString()) for f in schemas.STAGING_SCHEMA if f.name != "load_date"]
    ddl = ", ".join(f"`{n}` {t}" for n, t in [*columns, ("load_date", "date")])
    table = register_partitioned_table(spark, root, ddl, "load_date")
    for day in days:
        overwrite_partition_empty(spark, table, "load_date", day.isoformat(), columns)


def seed_raw(raw: DataFrame, root: str) -> None:
    """Write a flat raw table as a partitioned raw layer."""
    typed = raw.select(*[F.col(c).cast(schemas.RAW_SCHEMA[c].dataType).alias(c)
                         for c in schemas.RAW_COLUMNS])
    write_raw_days(typed, root)


def seed_staging(staging: DataFrame, root: str) -> None:
    """Write a flat staging table as a partitioned staging layer; all it held is replaced."""
    (staging.select(*schemas.STAGING_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("load_date").parquet(root))


# Catalog layout: one database per layer, with a description of each.
LAYER_SCHEMAS = {
    "raw": "Landed API responses, flattened, one Parquet partition per load day",
    "staging": "Typed snapshots keyed by (load_date, id); append-only",
    "marts": "Coin dimension, daily market fact and data-check results",
    "analytics": "Reports and analyses built on the marts",
}


def create_layers(spark: SparkSession, warehouse_root: str, reset: bool = False,
                  staging_table: str = "market_snapshots") -> str:
    """Create the layer databases and the typed staging table if absent.

    The staging table is an external Parquet table partitioned by load_date
    at ``<warehouse_root>/staging/<staging_table>``. ``reset`` drops the table
    definition first (its files stay, as for any external table). Returns the
    table's qualified name.
    """
    root = warehouse_root.rstrip("/")
    for name, comment in LAYER_SCHEMAS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` COMMENT '{comment}' "
                  f"LOCATION '{root}/{name}'")
    qualified = f"`staging`.`{staging_table}`"
    if reset:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.STAGING_SCHEMA)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet "
              f"PARTITIONED BY (load_date) LOCATION '{root}/staging/{staging_table}'")
    register_staged_days(spark, qualified)
    return qualified


def table_location(spark: SparkSession, table: str) -> str:
    """The folder of a catalog table."""
    return spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first().data_type


def registered_days(spark: SparkSession, table: str) -> set[dt.date]:
    """Days that the catalog table has a partition for."""
    return {dt.date.fromisoformat(r.partition.partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def register_staged_days(spark: SparkSession, table: str) -> None:
    """Make days that loads have written to the table's folder visible in the catalog.

    Days that the catalog knows keep their place, which may be another folder.
    """
    root = table_location(spark, table)
    stored = {r.load_date for r in read_staging(spark, root).select("load_date").distinct().collect()}
    new = sorted(stored - registered_days(spark, table))
    if new:
        parts = " ".join(f"PARTITION (load_date = DATE'{d}') LOCATION '{root}/load_date={d}'" for d in new)
        spark.sql(f"ALTER TABLE {table} ADD {parts}")


def point_day(spark: SparkSession, table: str, day: dt.date, folder: str) -> None:
    """Read ``day`` of a catalog table from ``folder`` from now on."""
    spark.sql(f"ALTER TABLE {table} PARTITION (load_date = DATE'{day}') SET LOCATION '{folder}'")


def replace_registered_days(spark: SparkSession, rows: DataFrame, table: str, days: list[dt.date]) -> None:
    """Replace whole days of the catalog table ``table`` by their ``rows``.

    All days are first written to a new folder beside the table's own. Then the
    catalog is told, day by day, to read them there, which is one step for each
    day: readers see the old day or the new one, and so does the next run after a
    crash. The replaced files stay where they are until the owner removes them.
    """
    folder = f"{table_location(spark, table)}_replaced/{uuid.uuid4().hex}"
    write_staging_days(rows.where(F.col("load_date").isin(days)), folder)
    for day in days:
        point_day(spark, table, day, f"{folder}/load_date={day}")

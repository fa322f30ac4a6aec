"""The table catalog: each table is a Parquet dataset ``<root>/<name>.parquet``.

Readers apply the layer's declared schema, so a scan reads only the columns a
query selects and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmart import schemas

DECLARED = {
    "market_payloads": schemas.PAYLOADS_SCHEMA,
    "raw_markets": schemas.RAW_SCHEMA,
    "market_snapshots": schemas.STAGING_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``.

    The three layer tables are read with their declared schema; any other
    table (such as the watchlist) keeps the schema stored in its files.
    """
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_payloads")


def raw_markets(spark: SparkSession, root: str) -> DataFrame:
    """The raw layer as stored: columns in stored order, load_date as text."""
    return spark.read.parquet(table_path(root, "raw_markets"))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_snapshots")


def tracked_coins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracked_coins")

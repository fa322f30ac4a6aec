"""The warehouse under fixed names that every session of the catalog can query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmart import schemas
from marketmart.plans.analytics import market_dashboard
from marketmart.plans.models import dim_coin_from_view, fct_market_daily_from_view
from marketmart.session import ensure_session
from marketmart.sources import layers

STAGING_TABLE = "staging.market_snapshots"
STAGING_VIEW = "staging.stg_markets"


def rebuild_table(df: DataFrame, name: str, partition_by: str | None = None) -> None:
    """Replace all rows of the catalog table ``name``, which is created when absent.

    Partitions without new rows go too."""
    spark = df.sparkSession
    if partition_by:
        df = df.select(*[c for c in df.columns if c != partition_by], partition_by)
    if not spark.catalog.tableExists(name):
        empty = df.limit(0).write.format("parquet")
        (empty.partitionBy(partition_by) if partition_by else empty).saveAsTable(name)
    with layers.whole_table_overwrites(spark):
        df.write.insertInto(name, overwrite=True)


def publish_warehouse(spark: SparkSession, staging: DataFrame, warehouse_root: str) -> DataFrame:
    """Publish the staging table, its view and both marts, and count what each holds.

    The staging table takes the rows of ``staging``. The view reads the table anew
    on every use, so later appends show at once; the marts show them after the next run.
    """
    ensure_session(spark)
    layers.create_layers(spark, warehouse_root)
    rebuild_table(staging.select(*schemas.STAGING_COLUMNS), STAGING_TABLE, "load_date")
    columns = ", ".join(f"`{src}` AS `{dst}`" for src, dst in schemas.STG_MARKETS_COLUMNS)
    spark.sql(f"CREATE OR REPLACE VIEW {STAGING_VIEW} AS SELECT {columns} FROM {STAGING_TABLE}")
    view = spark.table(STAGING_VIEW)
    rebuild_table(dim_coin_from_view(view), "marts.dim_coin")
    rebuild_table(fct_market_daily_from_view(view), "marts.fct_market_daily", "load_date")
    published = [(STAGING_TABLE, "table"), (STAGING_VIEW, "view"), ("marts.dim_coin", "table"),
                 ("marts.fct_market_daily", "table")]
    return spark.createDataFrame(
        [(*name.split("."), kind, len(spark.table(name).columns), spark.table(name).count())
         for name, kind in published],
        "schema_name string, relation string, kind string, columns int, rows bigint")


def build_market_dashboard(spark: SparkSession, staging: DataFrame, warehouse_root: str) -> DataFrame:
    """Rebuild the table ``analytics.market_dashboard`` and read it back."""
    ensure_session(spark)
    layers.create_layers(spark, warehouse_root)
    rebuild_table(market_dashboard(staging), "analytics.market_dashboard")
    return spark.table("analytics.market_dashboard")

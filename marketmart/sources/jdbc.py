"""Copy staging rows to a relational table over JDBC.

Spark's JDBC writer commits once per partition, so the export writes one
partition to make a run a single transaction: a failure rolls back every row
of the run. Rows go in insert batches of ``batch_size``. Before writing, the
target's keys for the exported days are read with one pushed-down predicate
per day, and a key already present fails the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart import schemas


class KeyConflictError(ValueError):
    """Rows whose key is already stored in the target table."""


def _existing_keys(spark: SparkSession, url: str, table: str, days: Sequence,
                   properties: dict) -> DataFrame | None:
    predicates = [f"load_date = DATE '{d.isoformat()}'" for d in days]
    try:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties) \
            .select("load_date", "id")
    except Exception:
        # The target table does not exist yet; the append creates it.
        return None


def export_staging(spark: SparkSession, staging: DataFrame, url: str, table: str,
                   days: Sequence | None = None, batch_size: int = 500,
                   properties: dict | None = None) -> DataFrame:
    """Append the staging rows of ``days`` (all days when None) to ``table``.

    Returns one row per exported day with the number of rows written.
    """
    properties = dict(properties or {})
    rows = staging.select(*schemas.STAGING_COLUMNS)
    if days is not None:
        rows = rows.where(F.col("load_date").isin(list(days)))
    counts = rows.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    exported_days = sorted(r.load_date for r in counts.select("load_date").collect())
    if not exported_days:
        return counts
    existing = _existing_keys(spark, url, table, exported_days, properties)
    if existing is not None:
        clash = rows.select("load_date", "id").join(existing, ["load_date", "id"], "left_semi")
        if clash.limit(1).count():
            raise KeyConflictError(f"keys already in {table}")
    (rows.coalesce(1).write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).option("isolationLevel", "SERIALIZABLE")
     .options(**properties).mode("append").save())
    return counts

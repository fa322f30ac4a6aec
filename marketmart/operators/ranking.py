"""Row numbers within groups that stay balanced when one group is huge.

A window ``row_number()`` over a group runs in one task, so a group holding a
third of the data becomes one third of the job on one core. Here rows are
range-partitioned on (group, order) instead; Spark samples the keys, so a
large group is split over many partitions. Each partition numbers its rows
locally, and a small table of per-(partition, group) counts turns local
numbers into group-wide ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.operators.joins import broadcast_checked
from marketmart.session import shared_dir


def number_within_groups(spark: SparkSession, df: DataFrame, group: Sequence[str],
                         order: Sequence[Column], column: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add ``column``: 1, 2, ... within each group under ``order``.

    ``order`` must be a total order within a group (end with a unique key).
    The locally numbered rows are checkpointed to the shared folder, so the
    counts and the rows below see one numbering even when adaptive execution
    coalesces partitions differently in two plans. Without a shared folder
    the plain window ``row_number`` is used.
    """
    try:
        shared_dir(spark)
    except RuntimeError:
        w = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn(column, F.row_number().over(w).cast("int"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + list(order)
    sorted_rows = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    local = sorted_rows.select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    # monotonically_increasing_id puts the partition number in the upper bits,
    # so within one partition consecutive rows have consecutive ids.
    blocks = local.groupBy("_part", *group).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_part", *group, "_first",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(broadcast_checked(offsets), ["_part", *group])
    return numbered.withColumn(
        column, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    ).drop("_part", "_mid", "_first", "_offset")

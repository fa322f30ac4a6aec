"""Window-based row selection.

All of these partition by a key and order inside the partition, so Spark
shuffles once on the key and, for a top-k, applies ``WindowGroupLimit``
before and after the shuffle, sending at most k rows per key and map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _cols(items: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order_by`` (newest first).

    ``order_by`` must make the choice unique; add a tie-breaker when the key
    does not.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_n_per_group(df: DataFrame, group: Sequence[str], order_by: Sequence[Column],
                    first: int, last: int, position: str = "position") -> DataFrame:
    """Rows numbered ``first``..``last`` (1-based) per group under ``order_by``.

    The number is kept as INT column ``position``.
    """
    w = Window.partitionBy(*group).orderBy(*order_by)
    numbered = df.withColumn(position, F.row_number().over(w).cast("int"))
    return numbered.where((F.col(position) >= first) & (F.col(position) <= last))

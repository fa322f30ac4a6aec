"""Declared data checks: each returns its failing rows or its failure count.

A check reports and never removes rows. Not-null checks of one model share a
single aggregation pass; uniqueness checks group on the checked columns with
map-side partial counts; the relationship check anti-joins distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    model: str
    check_name: str
    column_name: str
    columns: tuple[str, ...]
    parent: str | None = None
    parent_column: str | None = None


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value that occurs more than once, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per repeated combination; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1))


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field: str) -> DataFrame:
    """Distinct non-NULL child keys absent from the parent, with their row counts."""
    keys = (child.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("count")))
    parent_keys = parent.select(F.col(field).alias(column)).distinct()
    return keys.join(parent_keys, column, "left_anti")


# The 13 declared checks of the staging view, the dimension and the fact.
DECLARED_CHECKS = [
    Check("stg_markets", "not_null", "load_date", ("load_date",)),
    Check("stg_markets", "not_null", "coin_id", ("coin_id",)),
    Check("dim_coin", "not_null", "coin_id", ("coin_id",)),
    Check("dim_coin", "unique", "coin_id", ("coin_id",)),
    Check("dim_coin", "not_null", "symbol", ("symbol",)),
    Check("dim_coin", "not_null", "name", ("name",)),
    Check("fct_market_daily", "not_null", "load_date", ("load_date",)),
    Check("fct_market_daily", "not_null", "coin_id", ("coin_id",)),
    Check("fct_market_daily", "relationships", "coin_id", ("coin_id",), "dim_coin", "coin_id"),
    Check("fct_market_daily", "not_null", "price", ("price",)),
    Check("fct_market_daily", "not_null", "market_cap", ("market_cap",)),
    Check("fct_market_daily", "not_null", "volume", ("volume",)),
    Check("fct_market_daily", "unique_combination", "load_date,coin_id",
          ("load_date", "coin_id")),
]

RESULT_SCHEMA = "model string, check_name string, column_name string, failures bigint, passed boolean"


def quality_report(spark: SparkSession, models: dict[str, DataFrame],
                   checks: Sequence[Check] = DECLARED_CHECKS) -> DataFrame:
    """Evaluate ``checks`` over ``models``; one row per check.

    ``failures`` counts NULL rows, repeated non-NULL values, repeated key
    groups, or child rows whose key is missing from the parent. Each model's
    not-null checks run as one aggregation; the counts reach the driver only
    as a handful of numbers.
    """
    counts: dict[Check, int] = {}
    for model in dict.fromkeys(c.model for c in checks):
        nn = [c for c in checks if c.model == model and c.check_name == "not_null"]
        if nn:
            row = models[model].agg(*[
                F.count_if(F.col(c.columns[0]).isNull()).alias(f"c{i}")
                for i, c in enumerate(nn)]).first()
            for i, c in enumerate(nn):
                counts[c] = int(row[f"c{i}"])
    for c in checks:
        if c.check_name == "unique":
            counts[c] = check_unique(models[c.model], c.columns[0]).count()
        elif c.check_name == "unique_combination":
            counts[c] = check_unique_combination(models[c.model], c.columns).count()
        elif c.check_name == "relationships":
            missing = check_relationships(models[c.model], c.columns[0], models[c.parent],
                                          c.parent_column)
            counts[c] = int(missing.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0])
    rows = [(c.model, c.check_name, c.column_name, counts[c], counts[c] == 0) for c in checks]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def not_null_failures(models: dict[str, DataFrame],
                      checks: Sequence[Check] = DECLARED_CHECKS) -> DataFrame:
    """Every (check, row) failing a not-null check: model, column_name,
    load_date (NULL for a model without it) and coin_id."""
    parts = []
    for model in dict.fromkeys(c.model for c in checks if c.check_name == "not_null"):
        df = models[model]
        columns = [c.column_name for c in checks if c.model == model and c.check_name == "not_null"]
        failed = F.array_compact(F.array(*[F.when(F.col(c).isNull(), c) for c in columns]))
        load_date = F.col("load_date") if "load_date" in df.columns else F.lit(None).cast("date")
        parts.append(df.where(reduce(or_, [F.col(c).isNull() for c in columns])).select(
            F.lit(model).alias("model"), F.explode(failed).alias("column_name"),
            load_date.alias("load_date"), "coin_id"))
    return reduce(DataFrame.unionByName, parts)

"""Casts from the raw layer's JSON-decoded values to the staging types.

A raw measure is a DOUBLE. Staging holds DECIMAL(38,18) equal to the double's
shortest round-trip decimal text, rounded half-up to 18 places. Spark's own
DOUBLE -> DECIMAL cast formats through ``java.lang.Double.toString``, which
gives the shortest text only from Java 19 on; on older JVMs a few values (for
example ``6.183193115020001e16``) would gain a spurious last digit. There the
text is produced by one Arrow-batched pandas UDF per row batch, and the
decimal cast itself stays in the JVM.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart.schemas import DEC


@lru_cache(maxsize=8)
def _jvm_double_text_is_shortest(version: str) -> bool:
    try:
        major = int(version.split(".")[0])
        if major == 1:
            major = int(version.split(".")[1])
    except ValueError:
        return False
    return major >= 19


def jvm_double_text_is_shortest(spark: SparkSession) -> bool:
    """True when the JVM's ``Double.toString`` yields shortest round-trip text."""
    try:
        version = spark.sparkContext._jvm.System.getProperty("java.specification.version")
    except Exception:
        return False
    return _jvm_double_text_is_shortest(str(version))


def _shortest_texts_udf(schema: T.StructType):
    # Defined inside a function so that the UDF travels to the Python workers
    # by value and does not need this package installed there.
    def shortest_texts(frame: pd.DataFrame) -> pd.DataFrame:
        # repr(float) is the shortest text that reads back as the same double.
        out = {}
        for name in frame.columns:
            out[name] = [None if v is None or pd.isna(v) else repr(float(v))
                         for v in frame[name]]
        return pd.DataFrame(out)

    return F.pandas_udf(shortest_texts, schema)


def double_columns_as_text(spark: SparkSession, cols: dict[str, Column]) -> dict[str, Column]:
    """Shortest round-trip text of several DOUBLE columns, computed together.

    NaN and infinite values give the texts ``nan`` and ``inf``, which no decimal
    cast accepts, so they surface as uncastable values.
    """
    names = list(cols)
    if jvm_double_text_is_shortest(spark):
        return {n: cols[n].cast("string") for n in names}
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    udf = _shortest_texts_udf(schema)
    packed = udf(F.struct(*[cols[n].alias(n) for n in names]))
    # pandas cannot tell NaN from NULL, so NaN is named here.
    return {n: F.when(F.isnan(cols[n]), "nan").otherwise(packed.getField(n)) for n in names}


def text_to_decimal(text: Column, strict: bool = True) -> Column:
    """Decimal text to DECIMAL(38,18), rounding half-up to 18 places.

    ``strict`` raises on text that is not a number or is 10^20 or more;
    otherwise such text gives NULL.
    """
    return text.cast(DEC) if strict else text.try_cast(DEC)


def rank_to_int(value: Column, strict: bool = True) -> Column:
    """A DOUBLE rank rounded half away from zero to INT."""
    rounded = F.round(value, 0)
    return rounded.cast("int") if strict else rounded.try_cast("int")


def iso_to_timestamp(text: Column, strict: bool = True) -> Column:
    """ISO-8601 text to TIMESTAMP_NTZ; a trailing zone designator is dropped."""
    return text.cast("timestamp_ntz") if strict else text.try_cast("timestamp_ntz")


def iso_date(text: Column, strict: bool = True) -> Column:
    """``YYYY-MM-DD`` text to DATE."""
    return text.cast("date") if strict else text.try_cast("date")

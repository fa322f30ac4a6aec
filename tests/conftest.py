import datetime as dt
import decimal
import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.ansi.enabled", "true")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _number(v):
    return isinstance(v, (float, decimal.Decimal))


def _same(u, v):
    """Decimals are compared exactly, floats by their relative error."""
    if isinstance(u, float) or isinstance(v, float):
        return _number(u) and _number(v) and (
            math.isclose(u, v, rel_tol=1e-9) or (math.isnan(u) and math.isnan(v)))
    return u == v


def same_rows(left, right):
    """Multiset equality of rows; see ``_same`` for numbers."""
    groups = ({}, {})
    for rows, group in zip((left, right), groups):
        for row in rows:
            row = tuple(_norm(x) for x in row)
            group.setdefault(tuple("<n>" if _number(x) else x for x in row), []).append(row)
    if {k: len(v) for k, v in groups[0].items()} != {k: len(v) for k, v in groups[1].items()}:
        return False
    order = lambda row: [(0, float(x)) if _number(x) else (1, repr(x)) for x in row]
    return all(_same(u, v) for k in groups[0]
               for x, y in zip(sorted(groups[0][k], key=order), sorted(groups[1][k], key=order))
               for u, v in zip(x, y))

"""Joins of wide rows behind a key filter return what the plain joins return."""

import pytest

from marketmart.operators import joins
from tests.conftest import same_rows


@pytest.mark.parametrize("words", [1, 64, joins.FILTER_WORDS])
def test_filtered_joins_equal_plain_joins(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    rows = [(i % 50, None if i % 7 == 0 else f"k{i % 13}", f"row {i}") for i in range(400)]
    df = spark.createDataFrame(rows + rows[:5], "day int, id string, _word string")
    keys = spark.createDataFrame([(1, "k1", 0), (2, "k2", 0), (2, "k2", 0), (3, None, 0), (49, "k10", 0)] * 3,
                                 "day int, id string, _bits int")
    for on in (["day"], ["id"], ["day", "id"]):
        for found, kind in ((joins.keep_matching, "left_semi"), (joins.drop_matching, "left_anti")):
            expected = df.join(keys.select(*on), on, kind).select(*df.columns)
            result = found(df, keys, on)
            assert result.columns == df.columns and same_rows(result.collect(), expected.collect())
    assert joins.keep_matching(df, keys.limit(0), ["day"]).count() == 0
    assert joins.drop_matching(df, keys.limit(0), ["day"]).count() == 405


def test_few_other_rows_reach_the_exact_join(spark):
    df, keys = spark.range(100_000), spark.range(0, 100_000, 100)
    passed = joins.likely_matches(df, keys, ["id"])
    assert 1000 <= passed.count() < 1100
    plan = passed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan

"""Queries without reference SQL against plain-Python recomputations."""

import datetime as dt
import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pandas as pd
import pytest
from marketmart.plans import analytics, sketches


def _dec(text):
    with localcontext() as ctx:
        ctx.prec = 80
        return Decimal(text).quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP)


def test_top_symbols_count_distinct_coins(spark):
    rows = [("x", f"coin{i % 7}") for i in range(40)] + [("y", "a"), ("y", "b"), ("y", "b"), ("z", "c"), (None, "d"), ("z", None)]
    got = sketches.approx_top_symbols(spark.createDataFrame(rows, "symbol string, id string"), top=2)
    assert {r.symbol: r.coins for r in got.collect()} == {"x": 7.0, "y": 2.0}


def test_crossovers_of_prices_of_any_size(spark):
    """Against fractions; the averages of such prices don't fit a decimal."""
    prices = {"huge": [Decimal(10) ** 19 + (-1) ** (i // 9) * i * Decimal("0.001") for i in range(80)],
              "tiny": [Decimal("1e-18") * (5 + i * 7 % 11) for i in range(80)], "short": [Decimal(1)] * 29 + [None]}
    first = dt.date(2026, 1, 1)
    rows = [(i, first + dt.timedelta(days=d), p) for i, ps in prices.items() for d, p in enumerate(ps)]
    expected = set()
    for i, ps in prices.items():
        ps = [Fraction(p) for p in ps if p is not None]
        side = [sum(ps[d - 6:d + 1]) / 7 - sum(ps[d - 29:d + 1]) / 30 for d in range(29, len(ps))]
        expected |= {(i, first + dt.timedelta(days=30 + k), "up" if b > 0 else "down")
                     for k, (a, b) in enumerate(zip(side, side[1:])) if (a <= 0 < b) or (a >= 0 > b)}
    staging = spark.createDataFrame(rows, "id string, load_date date, current_price decimal(38,18)")
    found = analytics.moving_average_crossovers(staging).collect()
    assert expected and {(r.id, r.load_date, r.direction) for r in found} == expected and len(found) == len(expected)

"""Join helpers that move few rows: checked broadcasts, and a filter in front of joins of wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast. Watchlists and
# day lists are far below it; anything larger is left to a shuffle join.
BROADCAST_MAX_ROWS = 100_000


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned unmarked and the planner picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Bits of a key filter, in words of 64. It takes 2 MB however many keys there are; beyond
# a few million keys it lets most rows pass, and the exact join behind it does all the work.
FILTER_WORDS = 1 << 17


def _bit(columns: Sequence[Column]) -> tuple[Column, Column]:
    """Word and place in it of a row's bit."""
    bit = F.pmod(F.xxhash64(*columns), F.lit(64 * FILTER_WORDS))
    return F.shiftright(bit, 6), (bit % 64).cast("int")


def _key_filter(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> tuple[DataFrame, Column]:
    """The filter's words, and the condition that a row of ``df`` meets one."""
    word, place = _bit([keys[c] for c in on])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    words = F.broadcast(keys.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")))
    word, place = _bit([df[c] for c in on])
    return words, (word == words["word"]) & (F.getbit(words["bits"], place) == 1)


def likely_matches(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` that may have a partner in ``keys``, found without a shuffle of ``df``.

    All rows with a partner are among them, and of the others a share of ``keys / (64 *
    FILTER_WORDS)``. Put it in front of an exact join of wide rows of which few match.
    """
    return df.join(*_key_filter(df, keys, on), "left_semi")


def keep_matching(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose columns ``on`` occur in ``keys``; only likely ones are shuffled.

    ``keys`` is read twice, so it should be a stored or a small frame. As in any
    semi join, a NULL matches nothing.
    """
    keys = keys.select(*on)
    return likely_matches(df, keys, on).join(keys, list(on), "left_semi").select(*df.columns)


def drop_matching(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose columns ``on`` do not occur in ``keys``; only likely matches are shuffled.

    ``df`` and ``keys`` are read twice, so they should be stored frames. As in any
    anti join, rows with a NULL stay.
    """
    keys = keys.select(*on)
    words, meets = _key_filter(df, keys, on)
    free = df.join(words, meets, "left_anti")
    return free.union(df.join(words, meets, "left_semi").join(keys, list(on), "left_anti").select(*df.columns))

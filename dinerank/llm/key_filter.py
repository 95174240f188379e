"""Joins by key that leave most rows of a wide table where they lie.

When a few rows of a table with long texts are wanted, a join by key shuffles all of them unless the
keys are few enough to be sent to every task. Here a filter of bounded size is sent instead: a field of
bits, with those set that the keys hash to. Only rows that it lets through are shuffled and compared
by their keys, so results are exact. The more keys there are, the more rows pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter; they are sent as one row for every 64, so as 16 MB at most.
BITS = 1 << 26


def _bit(key: Column) -> tuple[Column, Column]:
    """A key's word of 64 bits and its bit there."""
    place = F.xxhash64(key).bitwiseAND(F.lit(BITS - 1))
    return F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))


def _possible(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """Rows that the filter lets through (left_semi), or all others (left_anti)."""
    word, bit = _bit(F.col(key))
    words = keys.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    word, bit = _bit(rows[key])
    return rows.join(F.broadcast(words), (word == words["word"]) & (words["bits"].bitwiseAND(bit) != 0), how)


def matching(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """Rows joined with those of another table that have the same key. That table is read twice, so it should be a written one."""
    return _possible(rows, keyed, key, "left_semi").join(keyed, key)


def without(rows: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not in another table; those with a NULL key stay. Both tables are read twice, so they should be written ones."""
    return _possible(rows, unwanted, key, "left_anti").unionByName(_possible(rows, unwanted, key, "left_semi").join(unwanted.select(key), key, "left_anti"))

from __future__ import annotations

import pytest

from dinerank.llm import key_filter


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_rows_are_joined_exactly(spark, monkeypatch, bits):
    """With 64 bits nearly all rows pass the filter, so the keys themselves must decide."""
    monkeypatch.setattr(key_filter, "BITS", bits)
    rows = spark.createDataFrame([(k % 300, f"text {k}", k) for k in range(600)] + [(None, "no key", 0)], "id long, text string, word long")
    keys = spark.createDataFrame([(k, k * k) for k in range(0, 900, 7)], "id long, square long")
    wanted = set(range(0, 900, 7))
    found = key_filter.matching(rows, keys, "id").collect()
    assert sorted((r["id"], r["word"], r["square"]) for r in found) == sorted((k % 300, k, (k % 300) ** 2) for k in range(600) if k % 300 in wanted)
    rest = key_filter.without(rows, keys, "id").collect()
    assert sorted((r["id"] or -1, r["word"]) for r in rest) == sorted([(k % 300 or -1, k) for k in range(600) if k % 300 not in wanted] + [(-1, 0)])


def test_no_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (None, "b")], "id long, text string")
    keys = spark.createDataFrame([], "id long")
    assert key_filter.matching(rows, keys, "id").count() == 0
    assert key_filter.without(rows, keys, "id").count() == 2

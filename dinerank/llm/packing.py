"""Packing documents into sequences of a fixed length by cutting-stock column generation.

Documents are cut into full sequences and one rest each. How many rests there are of each length
(rounded up to a grid) is the demand of a cutting-stock problem: patterns say which lengths share a
sequence. A linear program over patterns is solved by column generation, a knapsack over the grid
finding the next pattern. Its size depends on the grid, never on the number of documents. The
solution is rounded, and rests, ranked within their length, take the places of the patterns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerank.llm.stored import stored
from dinerank.llm.tasks import returning_memory
from dinerank.llm.token_ids import word_tokenizer

LENGTH = 2048
#: Lengths are rounded up to multiples of this for the patterns.
GRID = 16
#: How far from the best the linear program may end.
NEAR = 0.001
#: Pieces that a task hands over at once, and ids in them.
PILED_ROWS = 4096
PILED_IDS = 1 << 19


def best_pattern(values: np.ndarray, slots: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths 1, 2, ... (in slots) that fits, by dynamic programming."""
    best, choice = np.zeros(slots + 1), np.zeros(slots + 1, np.int64)
    for room in range(1, slots + 1):
        gains = values[:room] + best[room - 1 :: -1]
        choice[room] = np.argmax(gains)
        best[room] = gains[choice[room]]
    pattern, room = np.zeros(slots, np.int64), slots
    while room > 0 and best[room] > 0:
        pattern[choice[room]] += 1
        room -= int(choice[room]) + 1
    return float(best[slots]), pattern


def _relaxed(demand: np.ndarray, slots: int, most: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each, by the simplex method with priced columns.

    Patterns may hold more of a length than is asked for: a column of -1 takes the surplus. Demands
    are raised a little, each by another amount, since ties would make the method go in circles.
    Any stage of it is a usable solution, so the number of steps can have a bound.
    """
    n = len(demand)
    demand = demand + np.random.default_rng(0).uniform(0.001, 0.01, n)
    columns = np.diag(slots // np.arange(1, n + 1)).astype(float)
    costs = np.ones(n)
    inverse = np.diag(1 / np.diag(columns))
    used = inverse @ demand
    bound = demand @ np.arange(1, n + 1) / slots
    for step in range(most):
        prices = costs @ inverse
        cheapest = int(np.argmin(prices))
        if prices[cheapest] < -1e-9:
            column, cost = -np.eye(n)[cheapest], 0.0
        else:
            value, pattern = best_pattern(prices, slots)
            column, cost = pattern.astype(float), 1.0
            total = used[costs > 0].sum()
            bound = max(bound, total / value)
            if total <= (1 + NEAR) * bound:
                break
        change = inverse @ column
        rising = change > 1e-9
        ratios = np.where(rising, used / np.where(rising, change, 1), np.inf)
        leaves = int(np.argmin(ratios))
        used = np.maximum(used - ratios[leaves] * change, 0)
        used[leaves] = ratios[leaves]
        columns[:, leaves], costs[leaves] = column, cost
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        if step % 1000 == 999:
            inverse = np.linalg.inv(columns)
    return columns[:, costs > 0].astype(np.int64), used[costs > 0]


def _filled(demand: np.ndarray, slots: int) -> list[tuple[np.ndarray, int]]:
    """Patterns for the few lengths that rounding leaves: the longest that fits, again and again."""
    left, out = demand.copy(), []
    while left.any():
        pattern, room = np.zeros(slots, np.int64), slots
        while room and left[:room].any():
            size = int(np.flatnonzero(left[:room])[-1])
            fits = min(int(left[size]), room // (size + 1))
            pattern[size] += fits
            left[size] -= fits
            room -= fits * (size + 1)
        times = max(1, int((left[pattern > 0] // pattern[pattern > 0]).min()) + 1)
        left -= (times - 1) * pattern
        out.append((pattern, times))
    return out


def cutting_plan(demand: np.ndarray, slots: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many sequences follow each; together they hold the demand exactly.

    demand[k] counts pieces of k + 1 slots. A sequence has room for `slots`.
    """
    demand = np.asarray(demand, np.int64)
    if not demand.any():
        return []
    patterns, used = _relaxed(demand.astype(float), slots)
    plan, left = [], demand.copy()
    for k in np.argsort(-used):
        pattern = patterns[:, k]
        times = int(min(np.floor(used[k] + 1e-6), (left[pattern > 0] // pattern[pattern > 0]).min(initial=np.iinfo(np.int64).max)))
        if times > 0 and pattern.any():
            plan.append((pattern, times))
            left -= times * pattern
    return plan + _filled(left, slots)


def token_pieces(docs: DataFrame, model: str, end_id: int, length: int = LENGTH, key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most `length` ids: full ones, then the rest.

    Pieces of a class (their length in steps of the grid) are counted within each task; `part` and
    `place` say which piece of the class it is. NULL and empty texts are the end id alone.
    """

    @returning_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = word_tokenizer(model), TaskContext.get().partitionId()
        seen = np.zeros(length // GRID + 1, np.int64)

        def piled(rows: list[tuple]) -> pa.RecordBatch:
            owner, starts, lengths, sums, totals, classes, places, ids = map(list, zip(*rows, strict=True))
            columns = [keys.take(pa.array(owner)), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)), pa.array(classes, pa.int32()), pa.array([part] * len(rows), pa.int32()), pa.array(places, pa.int64())]
            names = ["id", "start", "length", "ids_crc32", "doc_tokens", "class", "part", "place"]
            return pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * keep_ids, names=names + ["ids"] * keep_ids)

        for batch in batches:
            keys, rows, held = batch.column(0), [], 0
            for i, ids in tokenizer.encode(batch.column(1)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    size = -(-len(piece) // GRID)
                    rows.append((i, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), size, int(seen[size]), piece.view(np.int32) if keep_ids else None))
                    seen[size] += 1
                    held += len(piece)
                    if len(rows) >= PILED_ROWS or held >= PILED_IDS:
                        yield piled(rows)
                        rows, held = [], 0
            if rows:
                yield piled(rows)

    kind = docs.schema[key].dataType.simpleString()
    fields = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, class int, part int, place long" + ", ids array<int>" * keep_ids
    return docs.select(F.col(key).alias("id"), F.col(text).cast("string")).mapInArrow(cut, fields)


def _places(plan: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """Per pattern and class: the class, its first rank and last rank there, how many a sequence has, the first sequence."""
    rows, taken, sequence = [], {}, 0
    for pattern, times in plan:
        for size in np.flatnonzero(pattern).tolist():
            first = taken.get(size, 0)
            taken[size] = first + times * int(pattern[size])
            rows.append((size + 1, first, taken[size] - 1, int(pattern[size]), sequence))
        sequence += times
    return rows


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Give every piece of `token_pieces` a sequence and its offset there.

    Sequences hold at most `length` ids and have no gaps. Pieces are read several times, so they
    are written first. Only their lengths are ranked and placed; the ids join them at the end.
    """
    spark = pieces.sparkSession
    slots = length // GRID
    pieces = stored(pieces, "pieces")
    counts = pieces.groupBy("class", "part").agg(F.count("*").alias("n"))
    demand = np.zeros(slots, np.int64)
    for size, n in counts.groupBy("class").agg(F.sum("n")).collect():
        demand[size - 1] = n
    plan = _places(cutting_plan(demand, slots))
    patterns = spark.createDataFrame(plan, "class int, first long, last long, each long, sequence long")

    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("class", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.drop("ids").join(offsets, ["class", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    at = ranked.join(F.broadcast(patterns), (ranked["class"] == patterns["class"]) & F.col("rank").between(F.col("first"), F.col("last")))
    placed = at.withColumn("sequence_id", F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each")))
    earlier = Window.partitionBy("sequence_id").orderBy(ranked["class"].desc(), "rank").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    found = placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(*columns, ranked["class"], "part", "place")
    if "ids" not in pieces.columns:
        return found.select(*columns)
    piece = ["class", "part", "place"]
    return found.join(pieces.select(*piece, "ids"), piece).select(*columns, "ids")

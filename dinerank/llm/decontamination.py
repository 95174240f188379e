"""Benchmark passages in documents: an exact containment join of word windows.

A window of an item is contained in a document if all its shingles are, in order. So one shingle
of each window, the one that documents hold least often, is a sufficient prefix of it: only places
where a document has that shingle are looked at. The place of the shingle within the window then
bounds where the window must lie in the document, and the whole window is verified there.

Items are joined in blocks of bounded size, each against all documents, so that what tasks hold
does not grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerank.llm.stored import stored
from dinerank.llm.tasks import returning_memory
from dinerank.llm.words import ALPHANUMERIC, runs, words_of

WINDOW = 13
#: Words per shingle; items with fewer words are told by shorter ones.
SHINGLE = 3
#: Bytes of item texts that are joined at once.
BLOCK_BYTES = 32 << 20

_FILTER_BITS = 22


@dataclass
class Shingles:
    """Shingles to look for, with a bitmap that rules most others out."""

    size: int
    hashes: np.ndarray  # sorted, distinct

    def __post_init__(self) -> None:
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[(self.hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words begin one of the shingles, and which."""
        found = runs(words, self.size)
        at = np.flatnonzero(self.seen[(found >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        which = np.minimum(np.searchsorted(self.hashes, found[at]), len(self.hashes) - 1)
        real = self.hashes[which] == found[at]
        return at[real], which[real]


@dataclass
class Windows:
    """Windows of one size: their hashes, their items, and all their shingles in a row each."""

    size: int
    hashes: np.ndarray
    items: np.ndarray
    shingles: np.ndarray


def item_windows(texts: pa.Array) -> list[Windows]:
    """All windows of all items, by size; an item with fewer words than a window is one by itself."""
    found: dict[int, list[tuple[np.ndarray, ...]]] = {}
    for w in words_of(texts, ALPHANUMERIC):
        hashes = w.hashes(lower=True)
        for k, (a, b) in enumerate(zip(w.words[:-1], w.words[1:], strict=True)):
            if b > a:
                size = int(min(WINDOW, b - a))
                parts = runs(hashes[a:b], min(SHINGLE, size))
                each = np.lib.stride_tricks.sliding_window_view(parts, size - min(SHINGLE, size) + 1)
                whole = runs(hashes[a:b], size)
                found.setdefault(size, []).append((whole, np.full(len(whole), w.first_text + k), each))
    return [Windows(size, *(np.concatenate(x) for x in zip(*rows, strict=True))) for size, rows in sorted(found.items())]


def _by_size(windows: list[Windows]) -> list[Shingles]:
    sizes = {min(SHINGLE, w.size) for w in windows}
    return [Shingles(n, np.unique(np.concatenate([w.shingles.ravel() for w in windows if min(SHINGLE, w.size) == n]))) for n in sorted(sizes)]


def shingle_counts(docs: DataFrame, wanted: list[Shingles], text: str = "text") -> dict[int, np.ndarray]:
    """How often all documents hold each of some shingles."""

    @returning_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(len(s.hashes), np.int64) for s in wanted]
        for batch in batches:
            for w in words_of(batch.column(0), ALPHANUMERIC):
                words = w.hashes(lower=True)
                for total, shingles in zip(totals, wanted, strict=True):
                    total += np.bincount(shingles.places(words)[1], minlength=len(total))
        for shingles, total in zip(wanted, totals, strict=True):
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), shingles.size)), pa.array(some), pa.array(total[some])], names=["size", "which", "n"])

    rows = docs.select(F.col(text).cast("string")).mapInArrow(count, "size long, which long, n long").groupBy("size", "which").agg(F.sum("n").alias("n")).toArrow()
    out = {s.size: np.zeros(len(s.hashes), np.int64) for s in wanted}
    size, which, n = (rows[c].to_numpy() for c in ("size", "which", "n"))
    for k, total in out.items():
        total[which[size == k]] = n[size == k]
    return out


@dataclass
class _Prefixes:
    """Windows of one size, ordered by the shingle they are looked up by."""

    size: int
    shingles: Shingles
    bounds: np.ndarray  # windows of shingle i: bounds[i]:bounds[i + 1]
    offsets: np.ndarray  # where the shingle lies within the window
    hashes: np.ndarray
    items: np.ndarray

    def hits(self, words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and items of the windows that occur within a text."""
        at, which = self.shingles.places(words)
        n = self.bounds[which + 1] - self.bounds[which]
        window = np.repeat(self.bounds[which] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        begin = np.repeat(at, n) - self.offsets[window]
        inside = (begin >= 0) & (begin + self.size <= len(words))
        begin, window = begin[inside], window[inside]
        inside = text[begin] == text[begin + self.size - 1]
        begin, window = begin[inside], window[inside]
        places, back = np.unique(begin, return_inverse=True)
        parts = words[places[:, None] + np.arange(self.size)]
        whole = np.array([runs(p, self.size)[0] for p in parts], np.uint64)
        same = whole[back] == self.hashes[window] if len(back) else np.zeros(0, bool)
        return begin[same], self.items[window[same]]


def _prefixes(windows: Windows, shingles: Shingles, counts: np.ndarray) -> _Prefixes:
    """Look each window up by its shingle that documents hold least often."""
    which = np.searchsorted(shingles.hashes, windows.shingles)
    offsets = np.argmin(counts[which], axis=1)
    chosen = which[np.arange(len(which)), offsets]
    order = np.argsort(chosen, kind="stable")
    used, firsts = np.unique(chosen[order], return_index=True)
    return _Prefixes(windows.size, Shingles(shingles.size, shingles.hashes[used]), np.append(firsts, len(order)), offsets[order], windows.hashes[order], windows.items[order])


def _covered(begin: np.ndarray, end: np.ndarray) -> list[dict[str, int]]:
    """Word ranges as few ranges that don't overlap."""
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], begin[1:] > end[:-1]])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(begin) - 1]])
    return [{"begin": int(a), "end": int(b)} for a, b in zip(begin[new], end[last], strict=True)]


def _joined(docs: DataFrame, ids: list[str | None], index: list[_Prefixes], key: str, text: str) -> DataFrame:
    """Per document: number of words, word ranges that windows cover, and the items with windows there."""
    ranges = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    @returning_memory
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch.column(1), ALPHANUMERIC):
                words, text_of = w.hashes(lower=True), w.text_of_word()
                found = [(*p.hits(words, text_of), p.size) for p in index]
                begin = np.concatenate([np.zeros(0, np.int64), *(b for b, _, _ in found)])
                end = begin + np.concatenate([np.zeros(0, np.int64), *(np.full(len(b), size) for b, _, size in found)])
                items = np.concatenate([np.zeros(0, np.int64), *(i for _, i, _ in found)])
                owner = text_of[begin]
                covered, named = [[] for _ in w.counts], [[] for _ in w.counts]
                for k in np.unique(owner).tolist():
                    own = owner == k
                    covered[k] = _covered(begin[own] - w.words[k], end[own] - w.words[k])
                    named[k] = sorted({ids[i] for i in np.unique(items[own]).tolist()} - {None})
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(w.first_text, len(w.counts)), pa.array(w.counts), pa.array(covered, ranges), pa.array(named, pa.list_(pa.string()))], names=["id", "n_words", "ranges", "items"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), F.col(text).cast("string")).mapInArrow(scan, f"id {kind}, n_words long, ranges array<struct<begin: bigint, end: bigint>>, items array<string>")


def _covered_words(ranges: Column) -> Column:
    """Words in any of the ranges, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    step = lambda s, r: F.struct((s["n"] + F.greatest(r["end"] - F.greatest(r["begin"], s["end"]), F.lit(0))).alias("n"), F.greatest(s["end"], r["end"]).alias("end"))
    return F.aggregate(F.array_sort(ranges), start, step)["n"]


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document: its words, those inside benchmark windows, their ranges, and the items found.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z folded. NULL and empty
    texts have no words and are never hit; items without words match nothing. An item without an
    id still hits but is not listed. Repeated rows each get their own result.
    """
    own = items.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).cast("string").alias("text")).filter("text is not null")
    size = own.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    given = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    # Results of several blocks are put together by a key that each row is given once.
    rows = stored(given.withColumn("row", F.monotonically_increasing_id()), "documents") if blocks > 1 else given
    parts = []
    for block in range(blocks):
        table = own.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        windows = item_windows(table["text"])
        shingles = _by_size(windows)
        counts = shingle_counts(rows, shingles) if shingles else {}
        by = {s.size: s for s in shingles}
        index = [_prefixes(w, by[min(SHINGLE, w.size)], counts[min(SHINGLE, w.size)]) for w in windows]
        parts.append(_joined(rows, table["item"].to_pylist(), index, "row" if blocks > 1 else "id", "text"))
    found = parts[0]
    if blocks > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        together = lambda lists: F.flatten(F.collect_list(lists))
        merged = found.groupBy(F.col("id").alias("row")).agg(F.first("n_words").alias("n_words"), together("ranges").alias("ranges"), F.array_sort(F.array_distinct(together("items"))).alias("items"))
        found = rows.select("row", "id").join(merged, "row")
    return found.select(F.col("id").alias(key), "n_words", _covered_words(F.col("ranges")).alias("n_hit"), "ranges", "items")


def contaminated(n_words: Column, n_hit: Column) -> Column:
    """A twentieth of the words or more lie inside benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)

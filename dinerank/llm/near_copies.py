"""Near copies: documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

An exact similarity join with token-combination prefixes:

1. Shingle counts over all documents mark frequent shingles. They are only used to order shingles,
   rare ones first, so a rough count in a fixed number of cells does.
2. Documents with equal sets are one node from here on.
3. Two sets that are similar enough share part of their prefixes in that order. Rare shingles are
   indexed one by one. Frequent ones are indexed as pairs, for which the prefix is extended: they
   are dealt into classes, and a class of p shingles in the prefix counts p - 1.
4. Nodes that share an entry which few have are paired. How many entries a pair shares bounds how
   much the sets can share, which rules out most pairs. Nodes that share an entry which many have
   meet at its smallest node instead, where the same bound is applied in blocks of bounded size.
   What is left joins into clusters, and their sets are compared exactly, again in blocks.
5. Links join into components.

Pairs are only formed where an entry has few nodes: a block returns the component of each of its
members. Groups of thousands of near copies cost time within blocks, not rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.llm.components import connected
from dinerank.llm.key_filter import matching, without
from dinerank.llm.stored import stored
from dinerank.llm.tasks import returning_memory
from dinerank.llm.words import SPACED, mixed, runs, words_of

SHINGLE = 5
#: Per cent of the union that two sets must share.
PERCENT = 75
#: Cells that shingles are counted in, and the count in one task from which a cell is frequent.
CELLS = 1 << 22
FREQUENT = 4
#: Nodes that an entry may have for all pairs of them to be formed; beyond, they meet as a group.
PAIRED = 16
#: Members of a group that are compared with each other at once.
BLOCK = 1024

_TOKEN_BITS = np.uint64(52)
_TOKEN = (np.uint64(1) << _TOKEN_BITS) - np.uint64(1)
_TEXTS = 1 << 11


def _sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slice by slice: the first text, each text's part of the shingles, and the distinct shingles, sorted within a text."""
    for begin in range(0, len(texts), _TEXTS):
        for w in words_of(texts.slice(begin, _TEXTS), SPACED):
            words, text = w.hashes(lower=True), w.text_of_word().astype(np.uint64)
            whole = runs(words, size)
            inside = text[size - 1 :] == text[: len(text) - size + 1] if len(text) >= size else np.zeros(0, bool)
            keys = [(text[: len(whole)][inside] << _TOKEN_BITS) | (whole[inside] & _TOKEN)]
            for n in range(1, size):
                short = np.flatnonzero(w.counts == n)
                if len(short):
                    keys.append((short.astype(np.uint64) << _TOKEN_BITS) | (mixed(runs(words, n)[w.words[short]] + np.uint64(n)) & _TOKEN))
            found = np.sort(np.concatenate(keys))
            found = found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
            yield begin + w.first_text, np.searchsorted(found, np.arange(len(w.counts) + 1, dtype=np.uint64) << _TOKEN_BITS), found & _TOKEN, found >> _TOKEN_BITS


def frequency_levels(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Per cell of shingles, 0 if they are rare, else the logarithm of their count over all documents."""

    @returning_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, _, tokens, _ in _sets(batch.column(0)):
                np.add.at(cells, (tokens % np.uint64(CELLS)).astype(np.int64), 1)
        heavy = np.flatnonzero(cells >= FREQUENT + 2 * cells.mean())
        yield pa.RecordBatch.from_arrays([pa.array(heavy), pa.array(cells[heavy])], names=["cell", "n"])

    heavy = docs.select(F.col(text).cast("string")).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(CELLS, np.uint8)
    levels[heavy["cell"].to_numpy()] = np.minimum(15, np.log2(heavy["n"].to_numpy())).astype(np.uint8)
    return levels


def _least_common(n: int) -> int:
    """Shingles that a set of n must share with any similar one."""
    return -(-PERCENT * n // 100)


def _classes(n: int) -> int:
    """Classes that frequent shingles of a pair are dealt into, if its smaller set has n."""
    return 1 << max(0, n.bit_length() - 4)


def _combined(ranked: np.ndarray, rare: int) -> np.ndarray:
    """Index entries of a set that has too few rare shingles: those, and pairs of frequent ones of a class."""
    n, entries = len(ranked), [ranked[:rare]]
    for classes in {_classes(n), _classes(_least_common(n))}:
        kinds = (mixed(ranked[rare:]) % np.uint64(classes)).astype(np.int64)
        first = np.zeros(len(kinds), bool)
        first[np.unique(kinds, return_index=True)[1]] = True
        worth = rare + np.cumsum(~first)
        end = int(np.searchsorted(worth, n - _least_common(n) + 1)) + 1
        order = np.argsort(kinds[:end], kind="stable")
        tokens, kinds = ranked[rare : rare + end][order], kinds[:end][order]
        for k in range(1, int(np.bincount(kinds).max(initial=0))):
            same = kinds[k:] == kinds[:-k]
            entries.append(mixed(tokens[:-k][same] * np.uint64(3) + tokens[k:][same] + np.uint64(classes)))
    return np.concatenate(entries)


def index_entries(tokens: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, int, int]:
    """What a set is indexed by, its number of single rare shingles among that, and the last of them.

    Similar sets that differ share an entry at least. The last is the largest possible number if
    all rare shingles are indexed.
    """
    n, end = len(tokens), int(_TOKEN)
    need = n - _least_common(n) + 1
    if n < 3:  # only equal sets are similar
        return tokens[:0], 0, end
    level = levels[(tokens % np.uint64(CELLS)).astype(np.int64)]
    rare = tokens[level == 0]
    if len(rare) >= need:
        return rare[:need], need, int(rare[need - 1])
    often = np.lexsort((tokens, level))[len(rare) :]
    return _combined(np.concatenate([rare, tokens[often]]), len(rare)), len(rare), end


def _described(docs: DataFrame, key: str, text: str, levels: np.ndarray) -> DataFrame:
    """Per document: size and 128-bit digest of its set, and its index entries."""

    @returning_memory
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, tokens, owner in _sets(batch.column(1)):
                n = len(bounds) - 1
                digest = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
                for k, total in enumerate(digest):
                    np.add.at(total, owner.astype(np.int64), mixed(tokens + np.uint64(k + 1)))
                entries, rare, last = zip(*(index_entries(tokens[a:b], levels) for a, b in zip(bounds[:-1], bounds[1:], strict=True)), strict=True)
                places = np.concatenate([[0], np.cumsum([len(x) for x in entries])]).astype(np.int32)
                listed = pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate(entries).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array(np.diff(bounds)), *(pa.array(x.view(np.int64)) for x in digest), pa.array(rare), pa.array(last), listed], names=["id", "n", "d1", "d2", "rare", "last", "entries"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), F.col(text).cast("string")).mapInArrow(describe, f"id {kind}, n long, d1 long, d2 long, rare long, last long, entries array<long>")


def _shared(g: int, owner: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """How many tokens each two of g sets share."""
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    _, token, count = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = np.zeros(g * g, np.float32)
    few = count[token] <= 16
    t, o = token[few], owner[few]
    for k in range(1, min(16, len(t))):
        same = t[k:] == t[:-k]
        shared += np.bincount(np.minimum(o[k:], o[:-k])[same] * g + np.maximum(o[k:], o[:-k])[same], minlength=g * g)
    shared = shared.reshape(g, g)
    shared += shared.T
    t, o = token[~few], owner[~few]
    if len(t):
        t = np.concatenate([[0], np.cumsum(t[1:] != t[:-1])])
        for begin in range(0, int(t[-1]) + 1, 4096):
            a, b = np.searchsorted(t, [begin, begin + 4096])
            part = np.zeros((g, min(4096, int(t[-1]) + 1 - begin)), np.float32)
            part[o[a:b], t[a:b] - begin] = 1
            shared += part @ part.T
    return shared.astype(np.int64)


def _similar(table: pa.Table, shared: np.ndarray) -> np.ndarray:
    """Which sets of a block are similar, from whole sets."""
    sizes = np.asarray(table["tokens"].combine_chunks().value_lengths())
    return 100 * shared >= PERCENT * (sizes[:, None] + sizes[None, :] - shared)


def _likely(table: pa.Table, shared: np.ndarray) -> np.ndarray:
    """Which sets of a block may be similar, from the entries they share; as for pairs elsewhere."""
    n, rare, last = (table[c].to_numpy() for c in ("n", "rare", "last"))
    least = np.minimum(n[:, None], n[None, :])
    rest = n - rare
    most = np.minimum(np.where(last[:, None] <= last[None, :], rest[:, None], rest[None, :]) + shared, least)
    return (100 + PERCENT) * most >= PERCENT * (n[:, None] + n[None, :])


def _block_components(table: pa.Table, judge: Callable[[pa.Table, np.ndarray], np.ndarray]) -> pa.Table:
    """Each member of a block that is linked, with the smallest member it is linked to directly or through others."""
    ids, sets = table["id"], table["tokens"].combine_chunks()
    sizes = np.asarray(sets.value_lengths())
    similar = judge(table, _shared(len(sizes), np.repeat(np.arange(len(sizes)), sizes), sets.flatten().to_numpy()))
    order = np.argsort(ids.to_numpy(), kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    np.fill_diagonal(similar, True)
    while True:
        least = np.where(similar, rank[None, :], len(rank)).min(axis=1)
        least = least[order[least]]
        if (least == rank).all():
            break
        rank = least
    to = order[rank]
    moved = np.flatnonzero(to != np.arange(len(to)))
    return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(to[moved]))})


def _likely_pairs(few: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of nodes with a common entry that can be similar, from rows of entry and id.

    Of two nodes, the one whose rare entries end first has all of them compared: those that the
    other lacks are missing from its set.
    """
    lists = few.groupBy("entry").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    pair = lambda a, at: F.transform(F.slice("ids", at + 2, PAIRED), lambda b: F.struct(a.alias("a"), b.alias("b")))
    shared = lists.select(F.inline(F.flatten(F.transform("ids", pair)))).groupBy("a", "b").agg(F.count("*").alias("shared"))
    side = lambda name: nodes.select(F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "rare", "last")))
    sized = PERCENT * F.greatest("n_a", "n_b") <= 100 * F.least("n_a", "n_b")
    both = shared.join(side("a"), "a").join(side("b"), "b").filter(sized)
    first = F.col("last_a") <= F.col("last_b")
    most = F.when(first, F.col("n_a") - F.col("rare_a")).otherwise(F.col("n_b") - F.col("rare_b")) + F.col("shared")
    return both.filter((100 + PERCENT) * most >= PERCENT * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _in_blocks(members: DataFrame) -> DataFrame:
    """Rows of at and id, each once for every block (at, i, j) that its node is compared in."""
    sizes = members.groupBy("at").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = members.join(sizes, "at").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.col("at"), F.least(k, F.col("own")).alias("i"), F.greatest(k, F.col("own")).alias("j")))
    return own.select("id", F.explode(others).alias("block"))


def _likely_in_groups(met: DataFrame, nodes: DataFrame, kind: str) -> DataFrame:
    """Links between nodes that share an entry which many have and can be similar, from all entries they share with any."""
    blocks = _in_blocks(met.filter(F.col("nodes") > PAIRED).select("at", "id").distinct())
    shared = met.join(blocks.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.collect_set("entry").alias("tokens"))
    described = shared.join(nodes.select("id", "n", "rare", "last"), "id").join(blocks, "id").select("block.*", "id", "n", "rare", "last", "tokens")
    return described.groupBy("at", "i", "j").applyInArrow(lambda table: _block_components(table, _likely), f"a {kind}, b {kind}")


def _grouped(nodes: DataFrame, kind: str) -> DataFrame:
    """Per node, the blocks it is compared in."""
    # Dealt out by entry once, for counting and for the join.
    entries = nodes.select("id", F.explode("entries").alias("entry")).repartition("entry")
    common = entries.groupBy("entry").agg(F.min("id").alias("at"), F.count("*").alias("nodes")).filter("nodes > 1")
    met = stored(entries.join(common, "entry"), "entries")
    pairs = _likely_pairs(met.filter(F.col("nodes") <= PAIRED).select("entry", "id"), nodes)
    clusters = connected(pairs.unionByName(_likely_in_groups(met, nodes, kind)), "a", "b")
    members = stored(clusters.select(F.col("component").alias("at"), F.explode(F.array("component", "node")).alias("id")).distinct(), "members")
    return _in_blocks(members).groupBy("id").agg(F.collect_list("block").alias("blocks"))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the size of its shingle set and the smallest document that links lead to.

    Texts are compared by distinct runs of five words, A-Z folded; a shorter text is one run. NULL,
    empty and blank texts have an empty set and link with nothing, so their component is their own
    id. A document without an id takes no part and has a NULL component. Rows that share an id
    count as one document; each is returned. Keys are integers.
    """
    levels = frequency_levels(docs, text)
    table = stored(_described(docs, key, text, levels), "sets")
    filled = table.filter("n > 0 and id is not null")
    equal = filled.groupBy("d1", "d2", "n").agg(F.min("id").alias("node"))
    kind = docs.schema[key].dataType.simpleString()
    copies = stored(filled.select("id").join(equal.select(F.col("node").alias("id")), "id", "left_anti").distinct(), "copies")
    blocks = stored(_grouped(without(filled, copies, "id"), kind), "blocks")

    @returning_memory
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, tokens, _ in _sets(batch.column(1)):
                lists = batch.column(2).slice(first, len(bounds) - 1)
                times = np.asarray(lists.value_lengths())
                rows = np.repeat(np.arange(len(times)), times)
                for begin in range(0, len(rows), 256):
                    part = rows[begin : begin + 256]
                    places = np.concatenate([[0], np.cumsum(np.diff(bounds)[part])]).astype(np.int32)
                    copies = np.concatenate([tokens[bounds[r] : bounds[r + 1]] for r in part]).view(np.int64)
                    at = lists.flatten().slice(begin, len(part))
                    yield pa.RecordBatch.from_arrays([*at.flatten(), batch.column(0).take(pa.array(part + first)), pa.ListArray.from_arrays(pa.array(places), pa.array(copies))], names=["at", "i", "j", "id", "tokens"])

    texts = matching(docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")), blocks, "id")
    sets = texts.select("id", "text", "blocks").mapInArrow(spread, f"at {kind}, i int, j int, id {kind}, tokens array<long>")
    links = sets.groupBy("at", "i", "j").applyInArrow(lambda table: _block_components(table, _similar), f"a {kind}, b {kind}")
    found = connected(links, "a", "b")

    nodes = table.select("id", "n", "d1", "d2").join(equal, ["d1", "d2", "n"], "left").join(found, "node", "left")
    component = F.when(F.col("id").isNull(), None).otherwise(F.coalesce("component", "node", "id"))
    return nodes.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))

"""Collocations: phrases whose words stand together more often than their parts alone suggest.

Each task counts phrases in a trie over word ids. Its upper levels are few: below them, hash
containers hold all phrases of a range of subtrees, and one that is full bursts into several, cut
where an early word changes. When a task holds too many phrases, the subtrees that repeat least are
spilled as sorted runs. Runs are dealt into partitions by the words of a phrase and merged there.

Runs carry the phrases' text, so counts are exact. A phrase's partition follows from all of its words:
one first word may begin a third of all phrases.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerank.llm.stored import stored
from dinerank.llm.words import Numbers, Words, mixed, words_of

#: Occurrences that a phrase needs.
LEAST = 10
#: Phrases returned per language.
BEST = 2000
#: A phrase goes if a longer one around it has this per cent of its occurrences.
INSIDE = 50
UNKNOWN = "und"
#: Bytes of text whose phrases are merged at once.
MERGED_BYTES = 2 << 20

_SEPARATOR = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_WORD = ~(_SEPARATOR | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8)))
#: Bits of a word id. A phrase is a number of up to three ids, the first word's on top.
_ID = 20
_MOST_WORDS = (1 << _ID) - 1
#: Phrases of a container that bursts, and of a whole trie that spills.
_FULL = 1 << 15
_HELD = 1 << 20
#: Phrases of a run.
_RUN = 1 << 19


class Container:
    """Phrases and their counts in a hash table."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.table = Numbers(16)
        self.table.add(mixed(keys))
        self.keys, self.counts = keys, counts

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Count distinct phrases."""
        hashes = mixed(keys)
        found = self.table.find(hashes)
        known = found >= 0
        self.counts[found[known]] += counts[known]
        self.table.add(hashes[~known])
        self.keys, self.counts = np.concatenate([self.keys, keys[~known]]), np.concatenate([self.counts, counts[~known]])


def _burst(keys: np.ndarray, counts: np.ndarray) -> list[tuple[int, Container]]:
    """Phrases as containers of half the full size at most, each with the first phrase of its range.

    A range begins where the first word changes, if that is possible, else the second, else anywhere.
    """
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    out, begin = [], 0
    while begin < len(keys):
        end = min(begin + _FULL // 2, len(keys))
        if end < len(keys):
            for level in (2, 1):
                cut = int(np.searchsorted(keys, keys[end] >> np.uint64(level * _ID) << np.uint64(level * _ID)))
                if cut > begin:
                    end = cut
                    break
        out.append((int(keys[begin]), Container(keys[begin:end], counts[begin:end].copy())))
        begin = end
    return out


class Trie:
    """Counts of phrases over the words of one task, each word with its language."""

    def __init__(self) -> None:
        self.known = Numbers(_ID + 1)
        self.words: list[bytes] = []
        self.languages: dict[str, int] = {}
        self.language: list[int] = []
        self.hashes: list[np.ndarray] = []
        self.ranges: list[tuple[int, Container]] = []

    def ids(self, hashes: np.ndarray, spelled) -> np.ndarray:
        """Ids (from 1) of words by their hashes; `spelled` gives the text and language of the word at a place."""
        found = self.known.find(hashes)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            for word, language in map(spelled, missing[first].tolist()):
                self.words.append(word)
                self.language.append(self.languages.setdefault(language, len(self.languages)))
            self.hashes.append(new)
            self.known.add(new)
            found[missing] = self.known.find(hashes[missing])
        return found.astype(np.uint64) + np.uint64(1)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Count distinct, sorted phrases."""
        bounds = np.searchsorted(keys, np.array([first for first, _ in self.ranges[1:]], np.uint64))
        bounds = np.concatenate([[0], bounds, [len(keys)]]) if self.ranges else np.array([0, len(keys)])
        after = []
        for (a, b), (first, container) in zip(zip(bounds[:-1], bounds[1:], strict=True), self.ranges or [(0, None)], strict=True):
            if container is not None and len(container.keys) + b - a <= _FULL:
                container.add(keys[a:b], counts[a:b])
                after.append((first, container))
                continue
            part, n = keys[a:b], counts[a:b]
            if container is not None:
                part, back = np.unique(np.concatenate([container.keys, part]), return_inverse=True)
                n = np.bincount(back, np.concatenate([container.counts, n])).astype(np.int64)
            parts = _burst(part, n)
            after += [(first, parts[0][1]), *parts[1:]] if parts else []
        self.ranges = after

    def held(self) -> int:
        return sum(len(c.keys) for _, c in self.ranges)

    def spill(self, partitions: int, share: float = 1.0) -> Iterator[pa.RecordBatch]:
        """Take out the containers whose phrases repeat least, as runs per partition and language."""
        order = sorted(range(len(self.ranges)), key=lambda k: self.ranges[k][1].counts.mean())
        out = [self.ranges[k][1] for k in order[: int(np.ceil(share * len(order)))]]
        gone = {id(c) for c in out}
        self.ranges = [(first, c) for first, c in self.ranges if id(c) not in gone]
        while out:
            run = [out.pop()]
            while out and sum(len(c.keys) for c in run) < _RUN:
                run.append(out.pop())
            yield self._written(np.concatenate([c.keys for c in run]), np.concatenate([c.counts for c in run]), partitions)

    def _written(self, keys: np.ndarray, counts: np.ndarray, partitions: int) -> pa.RecordBatch:
        """A run of phrases, sorted and packed for each partition and language."""
        places = [((keys >> np.uint64(k * _ID)) & np.uint64(_MOST_WORDS)).astype(np.int64) for k in (2, 1, 0)]
        hashes = np.concatenate([np.zeros(1, np.uint64), *self.hashes])
        whole = np.zeros(len(keys), np.uint64)
        for p in places:
            whole = mixed(whole + hashes[p])
        parts = (whole % np.uint64(partitions)).astype(np.int64)
        owner = np.array([0, *self.language])[places[0]]
        order = np.lexsort((keys, owner, parts))
        words = pa.array([None, *self.words], pa.binary()).cast(pa.large_string())
        phrases = pc.binary_join_element_wise(*(words.take(pa.array(p[order])) for p in places), pa.scalar(" ", pa.large_string()), null_handling="skip")
        parts, owner = parts[order], owner[order]
        firsts = np.flatnonzero(np.concatenate([[True], (parts[1:] != parts[:-1]) | (owner[1:] != owner[:-1])]))
        ends, counts = np.append(firsts, len(parts)), counts[order]
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), phrases), pa.scalar("\n", pa.large_string()))
        packed = [zlib.compress(run.as_buffer(), 1) for run in lines], [zlib.compress(counts[a:b], 1) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(parts[firsts]), pa.array(list(self.languages)).take(pa.array(owner[firsts])), *map(pa.array, packed)], names=["part", "lang", "phrases", "counts"])


def _phrases(w: Words, ids: np.ndarray) -> np.ndarray:
    """All phrases of up to three words that stand within one piece of a text."""
    text, separators = w.text_of_word(), np.concatenate([[0], np.cumsum(_SEPARATOR[w.data])])[w.starts]
    joined = (text[1:] == text[:-1]) & (separators[1:] == separators[:-1])
    first, second = ids << np.uint64(2 * _ID), ids << np.uint64(_ID)
    pairs = first[:-1] | second[1:]
    triples = (pairs[:-1] | ids[2:])[joined[:-1] & joined[1:]] if len(ids) > 2 else pairs[:0]
    return np.concatenate([first, pairs[joined], triples])


def _runs(partitions: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for batch in batches:
            languages, salts = batch.column(1), batch.column(2).to_numpy().view(np.uint64)
            for w in words_of(batch.column(0), _WORD):
                if not len(w.starts):
                    continue
                if len(trie.words) + len(w.starts) + len(w.counts) > _MOST_WORDS:
                    yield from trie.spill(partitions)
                    trie = Trie()
                text = w.text_of_word() + w.first_text
                spelled = lambda k, w=w, text=text: (w.data[w.starts[k] : w.ends[k]].tobytes().lower(), languages[int(text[k])].as_py())
                ids = trie.ids(mixed(w.hashes(lower=True) + salts[text]), spelled)
                trie.add(*np.unique(_phrases(w, ids), return_counts=True))
                # The number of words of a language is the count of the phrase without words.
                salt, first, n = np.unique(salts[text], return_index=True, return_counts=True)
                none = trie.ids(salt, lambda k, text=text, first=first: (b"", languages[int(text[first[k]])].as_py())) << np.uint64(2 * _ID)
                order = np.argsort(none)
                trie.add(none[order], n[order])
                if trie.held() > _HELD:
                    yield from trie.spill(partitions, 0.5)
        yield from trie.spill(partitions)

    return count


def _merged(least: int):
    def merge(table: pa.Table) -> pa.Table:
        lines = b"\n".join(zlib.decompress(run.as_buffer()) for run in table["phrases"])
        counts = [np.frombuffer(zlib.decompress(run.as_buffer()), np.int64) for run in table["counts"]]
        phrases = pc.split_pattern(pa.array([lines], pa.binary()).cast(pa.string()), "\n").flatten()
        languages = table["lang"].combine_chunks().take(pa.array(np.repeat(np.arange(len(counts)), list(map(len, counts)))))
        flat = pa.table({"lang": languages, "phrase": phrases, "n": np.concatenate(counts)})
        total = flat.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])
        return total.filter(pc.greater_equal(total["n"], least))

    return merge


def phrase_counts(docs: DataFrame, text: str = "text", language: str = "lang", least: int = LEAST) -> DataFrame:
    """Per language, phrases of one to three words with at least `least` occurrences; '' counts all words."""
    lang = F.coalesce(F.col(language).cast("string"), F.lit(UNKNOWN))
    own = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("salt"))
    size = own.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    found = own.mapInArrow(_runs(max(1, -(-size // MERGED_BYTES))), "part long, lang string, phrases binary, counts binary")
    return found.groupBy("part").applyInArrow(_merged(least), "lang string, phrase string, n long")


def _within(words: Column) -> Column:
    """All phrases of two or more words inside a longer one."""
    n = F.size(words)
    of_size = lambda m: F.transform(F.sequence(F.lit(1), n - m + 1), lambda at: F.array_join(F.slice(words, at, m), " "))
    return F.flatten(F.transform(F.sequence(F.lit(2), n - 1), of_size))


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", least: int = LEAST, best: int = BEST) -> DataFrame:
    """Per language, the phrases of two or three words with the best scores, ranked.

    A phrase is cut into two parts where that scores lowest; the score compares its occurrences with
    those of both parts. Phrases that mostly stand inside a longer one are dropped. Words are runs
    without blanks, A-Z folded, and a phrase never spans punctuation or lines. A NULL text has no
    words; a NULL language is `und`. Repeated rows count each. Ties go to the more frequent phrase,
    then the first by its bytes. Without documents there are no rows.
    """
    counts = stored(phrase_counts(docs, text, language, least), "phrases")
    words = F.split("phrase", " ")
    found = counts.filter(F.contains("phrase", F.lit(" "))).withColumnRenamed("n", "a").withColumn("words", words)
    at = F.col("at")
    cuts = found.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("at"), "words")
    cuts = cuts.select("lang", "phrase", "a", "at", F.array_join(F.slice("words", F.lit(1), at), " ").alias("first"), F.array_join(F.slice("words", at + 1, F.size("words")), " ").alias("rest"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    exact = lambda c: f"cast({c} as decimal(18,0))"
    score = F.expr(f"({exact('a')} * {exact('a')} * 1000000) div ({exact('l')} * {exact('r')})")
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "at", "l", "r")).alias("cut"))
    longer = found.filter(F.size("words") > 2).select("lang", F.explode(_within(F.col("words"))).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = lowest.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < INSIDE * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= best)
    totals = counts.filter("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

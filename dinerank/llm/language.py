"""Language identification by prediction by partial matching.

One context tree over bytes holds, for every language, how often each byte followed each context
of up to `ORDER` bytes in training texts. The code length of a byte is that of its symbol in the
longest known context, plus an escape for each longer context that never saw it. With the counts
frozen, a text's code length is a sum over its bytes, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.llm.words import slices, text_buffers

ORDER = 3
#: Bytes of training text per language, taken as whole, different documents by a hash of their text.
TRAINING_BYTES = 2_000_000
UNKNOWN = "und"

_LETTER = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))


@dataclass
class ContextTree:
    """Strings seen in training as nodes of a tree; node 0 means unseen and node 1 the empty string.

    cost[node, language] is the code length of a string's last byte after the rest of it, in bits;
    escape[node, language] is that of leaving the string as a context.
    """

    languages: list[str]
    symbols: np.ndarray  # of each byte; bytes never seen share the last one
    child: np.ndarray
    cost: np.ndarray
    escape: np.ndarray

    def code_lengths(self, part: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Bits per text and language."""
        symbol = self.symbols[part]
        begins = np.zeros(len(part) + 1, bool)
        begins[own] = True
        width = self.child.shape[1]
        flat = self.child.ravel()
        before = np.ones(len(part), np.int32)  # the context of length k before each byte
        nodes, contexts = [], []
        for _ in range(ORDER + 1):
            contexts.append(before)
            node = flat[before.astype(np.int64) * width + symbol]
            nodes.append(node)
            before = np.concatenate([[np.int32(0)], node[:-1]])
            before[begins[:-1]] = 0
        out = np.zeros((len(own) - 1, len(self.languages)))
        depth = np.zeros(len(part), np.int8)
        for k, node in enumerate(nodes):
            depth[node > 0] = k
        last = np.choose(depth, nodes)
        text = np.repeat(np.arange(len(own) - 1), np.diff(own))
        escapes = [(k, np.flatnonzero((depth < k) & (context > 0))) for k, context in enumerate(contexts)]
        for language in range(len(self.languages)):
            bits = self.cost[:, language][last]
            for k, rows in escapes:
                bits[rows] += self.escape[:, language][contexts[k][rows]]
            out[:, language] = np.bincount(text, bits, minlength=len(own) - 1)
        return out


def _training_sample(labelled: DataFrame, text: str, language: str) -> DataFrame:
    """Different whole texts of each language, about TRAINING_BYTES of them but one at least, by a hash of the text.

    The sizes are broadcast: they have one row per language, as the tree has one column.
    """
    rows = labelled.select(F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("text")).filter("language is not null and text is not null and text != ''")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    different = rows.groupBy("language", "hash").agg(F.max(F.octet_length("text")).alias("bytes"))
    sizes = different.groupBy("language").agg(F.sum("bytes").alias("bytes"), F.min("hash").alias("first"))
    chosen = F.col("hash") / F.lit(2.0**64) + 0.5 <= F.lit(float(TRAINING_BYTES)) / F.col("bytes")
    sample = rows.join(F.broadcast(sizes), "language").filter(chosen | (F.col("hash") == F.col("first")))
    return sample.dropDuplicates(["language", "hash"]).select("language", "text")


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each string of up to ORDER + 1 bytes stands in texts of each language.

    A string is written as a number: its length, then its bytes in 32 bits.
    """
    for batch in batches:
        coded = batch.column(0).dictionary_encode()
        languages, names = coded.indices.to_numpy(), coded.dictionary
        data, offsets = text_buffers(batch.column(1))
        for begin, end in slices(offsets):
            own, part = offsets[begin : end + 1] - offsets[begin], data[offsets[begin] : offsets[end]].astype(np.int64)
            place = np.arange(len(part)) - np.repeat(own[:-1], np.diff(own))
            language = np.repeat(languages[begin:end].astype(np.int64), np.diff(own)) << 40
            string = np.zeros(len(part), np.int64)
            for length in range(1, ORDER + 2):
                string[1:] = string[:-1] << 8
                string |= part
                found, n = np.unique((language | length << 32 | string)[place >= length - 1], return_counts=True)
                yield pa.RecordBatch.from_arrays([names.take(pa.array(found >> 40)), pa.array(found & (1 << 40) - 1), pa.array(n)], names=["language", "string", "n"])


def learn(labelled: DataFrame, text: str, language: str) -> ContextTree | None:
    """The tree of a training sample; None if there is nothing to learn from.

    Spark counts the strings. Only the distinct ones come to the driver, and the sample bounds them.
    """
    strings = _training_sample(labelled, text, language).mapInArrow(_count_strings, "language string, string long, n long")
    counted = strings.groupBy("language", "string").agg(F.sum("n").alias("n")).toArrow()
    if not counted.num_rows:
        return None
    languages = sorted(counted["language"].unique().to_pylist())
    column = pc.index_in(counted["language"], pa.array(languages)).to_numpy()
    keys, row = np.unique(counted["string"].to_numpy(), return_inverse=True)
    count = np.zeros((len(keys), len(languages)))
    count[row, column] = counted["n"].to_numpy()
    return grow(languages, keys, count)


def grow(languages: list[str], strings: np.ndarray, counts: np.ndarray) -> ContextTree:
    """A tree with frozen code lengths from sorted strings, as numbers, and their counts per language.

    The nodes follow the strings' order, so those short enough to be contexts come first.
    """
    keys = np.concatenate([[0], strings])
    count = np.concatenate([np.zeros((2, len(languages))), counts])
    total, length, held = len(keys) + 1, keys >> 32, keys & 0xFFFFFFFF
    shorter = np.maximum(length - 1, 0)
    node = lambda size, value: np.searchsorted(keys, size << 32 | value) + 1
    parent = np.concatenate([[0], node(shorter, held >> 8)])
    suffix = np.concatenate([[0], node(shorter, held & (1 << 8 * shorter) - 1)])  # without its first byte
    seen = held[length == 1]
    width = len(seen) + 1
    symbols = np.full(256, width - 1)
    symbols[seen] = np.arange(len(seen))
    child = np.zeros((1 + int((length <= ORDER).sum()), width), np.int32)
    child[parent[2:], symbols[held[1:] & 255]] = np.arange(2, total)

    follow, kinds = np.zeros_like(count), np.zeros_like(count)
    np.add.at(follow, parent[2:], count[2:])
    np.add.at(kinds, parent[2:], count[2:] > 0)
    escape = np.where(follow > 0, np.log2(np.maximum(follow + kinds, 1) / np.maximum(kinds, 1)), 0)
    cost = np.zeros_like(count)
    cost[0] = escape[1] + np.log2(256)  # a byte never seen costs the same after any context
    for depth in range(1, ORDER + 2):
        here = np.flatnonzero(length == depth) + 1
        above = follow[parent[here]]
        without = cost[suffix[here]] if depth > 1 else np.full((len(here), len(languages)), np.log2(256))
        own = np.log2(np.maximum(above + kinds[parent[here]], 1) / np.maximum(count[here], 1))
        cost[here] = np.where(count[here] > 0, own, escape[parent[here]] + without)
    return ContextTree(languages, symbols, child, cost.astype(np.float32), escape.astype(np.float32))


def identify(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Per document: the language whose model codes it shortest, and that language's share of belief.

    Only `labelled` is learned from, by its text and language. Documents that are NULL or have no
    letter, and all documents if nothing can be learned, are `und` with a score of 0. Ties go to
    the language that comes first. The score compares average code lengths, so it doesn't depend
    on how long a text is.
    """
    tree = learn(labelled, text, language)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            names, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            for begin, end in slices(offsets) if tree else ():
                own, part = offsets[begin : end + 1] - offsets[begin], data[offsets[begin] : offsets[end]]
                bits = tree.code_lengths(part, own)
                letters = np.diff(np.concatenate([[0], np.cumsum(_LETTER[part])])[own]) > 0
                for k in np.flatnonzero(~letters):
                    letters[k] = any(map(str.isalpha, part[own[k] : own[k + 1]].tobytes().decode()))
                best = bits.argmin(axis=1)
                worse = (bits - bits.min(axis=1, keepdims=True)) / np.maximum(np.diff(own), 1)[:, None]
                belief = 1 / np.exp2(-8 * worse).sum(axis=1)
                names[begin:end] = np.where(letters, np.array(tree.languages, object)[best], UNKNOWN)
                scores[begin:end] = np.where(letters, belief, 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["id", "language", "score"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("id"), F.col(text).cast("string")).mapInArrow(predict, f"id {kind}, language string, score double")
    return found.withColumnRenamed("id", key)

"""Byte-pair encoding and decoding of whole texts, long ones as a tree of parts.

A long text is halved until its parts are short. Spark encodes the parts in parallel, wherever they
were cut. Where two neighbours meet, a window around the seam is encoded again, and grows until it has
a token in common with either side. Beyond such a token nothing depends on the seam: a sequence of
tokens is the encoding of a text if each two neighbours are that of theirs.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerank.llm.token_ids import WordTokenizer, word_tokenizer

#: Characters of a part, and of the first window on each side of a seam (longer than any special token).
PART = 1 << 14
WINDOW = 64

_WORD_END = "</w>"


def _seam(text: str, begin: int, end: int) -> int:
    """Where to halve a text: near the middle, where characters don't combine with those before them."""
    at = (begin + end) // 2
    normal = lambda part: unicodedata.normalize("NFC", part)
    before = lambda at: text[max(at - 8, 0) : at]
    while at < end and normal(before(at) + text[at : at + 8]) != normal(before(at)) + normal(text[at : at + 8]):
        at += 1
    return at


def cut(text: str, part: int) -> list[int]:
    """Where the parts of a text begin."""

    def halves(begin: int, end: int) -> list[int]:
        middle = _seam(text, begin, end) if end - begin > part else end
        return [begin] if middle >= end else halves(begin, middle) + halves(middle, end)

    return halves(0, len(text))


class Joiner:
    """Puts encoded parts of a text together."""

    def __init__(self, tokenizer: WordTokenizer) -> None:
        self.tokenizer = tokenizer.tokenizer
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        # Bytes of each token in a text without blanks; a token has one character for each.
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.size[number] = len(token.removesuffix(_WORD_END))
        for number, token in self.tokenizer.get_added_tokens_decoder().items():
            self.size[number] = len(token.content.encode())

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int64)

    def _common(self, ids: np.ndarray, ends: np.ndarray, others: np.ndarray, other_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of tokens that stand at the same place in both of two encodings."""
        _, here, there = np.intersect1d(ends, other_ends, return_indices=True)
        same = ids[here] == others[there]
        return here[same], there[same]

    def join(self, text: str, begin: int, seam: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of text[begin:end] from those of its parts before and after the seam."""
        width = WINDOW
        while True:
            first, last = max(begin, seam - width), min(end, seam + width)
            window = self.encode(text[first:last])
            if first == begin and last == end:
                return window
            ends = np.cumsum(self.size[window]) - self.size[self.encode(text[first:seam])].sum()
            head = tail = None
            if first == begin:
                head = left[:0], 0
            else:
                near = left[-len(window) - 2 * width :]
                places = np.cumsum(self.size[near]) - self.size[near].sum()
                own, there = self._common(near[1:-1], places[1:-1], window[1:-1], ends[1:-1])
                if len(own):
                    head = left[: len(left) - len(near) + own[-1] + 2], there[-1] + 2
            if last == end:
                tail = right[:0], len(window)
            else:
                near = right[: len(window) + 2 * width]
                own, there = self._common(near[1:-1], np.cumsum(self.size[near])[1:-1], window[1:-1], ends[1:-1])
                if len(own):
                    tail = right[own[0] + 1 :], there[0] + 1
            if head and tail and head[1] <= tail[1]:
                return np.concatenate([head[0], window[head[1] : tail[1]], tail[0]])
            width *= 2

    def tree(self, text: str, begins: list[int], parts: list[np.ndarray]) -> np.ndarray:
        """The ids of a text from those of all its parts, neighbours first."""
        ends = [*begins[1:], len(text)]
        nodes = list(zip(begins, ends, parts, strict=True))
        while len(nodes) > 1:
            pairs = zip(nodes[::2], nodes[1::2], strict=False)
            joined = [(a, d, self.join(text, a, b, d, left, right)) for (a, b, left), (_, d, right) in pairs]
            nodes = joined + nodes[len(nodes) & ~1 :]
        return nodes[0][2]


@lru_cache(maxsize=1)
def _joiner(model: str) -> Joiner:
    """The joiner of this worker process, made once for all texts."""
    return Joiner(word_tokenizer(model))


def _listed(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)))


def encode(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", part: int = PART) -> DataFrame:
    """Per document: the token ids of its text, as the tokenizer gives them for the whole text at once.

    `model` is the JSON text of a tokenizer with word ends that drops blanks. NULL and empty texts have
    no ids. Repeated rows and those without a key each get their own result. Texts of up to `part`
    characters are encoded where they lie. Only longer ones are cut and dealt out; one task then
    joins the parts of a text, so it holds that text and its ids.
    """
    kind = docs.schema[key].dataType.simpleString()
    own = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    long = F.coalesce(F.length("text") > part, F.lit(False))

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(model)
        for batch in batches:
            ids = _listed([found for _, found in tokenizer.encode(batch.column("text"))])
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"]).drop_columns(["text"] * ("begin" not in batch.schema.names))

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, whole in enumerate(batch.column("text")):
                begins = cut(whole.as_py(), part)
                parts = pa.array([whole.as_py()[a:b] for a, b in zip(begins, [*begins[1:], None], strict=True)], pa.string())
                same = pa.array([i] * len(begins))
                yield pa.RecordBatch.from_arrays([batch.column("row").take(same), batch.column("id").take(same), pa.array(begins), parts], names=["row", "id", "begin", "text"])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("begin")
        parts = [ids.values.to_numpy().astype(np.int64) for ids in table["ids"]]
        ids = _joiner(model).tree("".join(table["text"].to_pylist()), table["begin"].to_pylist(), parts)
        return pa.table([table["id"].slice(0, 1), _listed([ids])], names=["id", "ids"])

    short = own.filter(~long).mapInArrow(encode_texts, f"id {kind}, ids array<int>")
    fields = f"row long, id {kind}, begin long, text string"
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = own.filter(long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut_texts, fields)
    encoded = parts.repartition(tasks, "row", "begin").mapInArrow(encode_texts, f"{fields}, ids array<int>")
    joined = encoded.groupBy("row").applyInArrow(join, f"id {kind}, ids array<int>")
    return short.unionByName(joined).withColumnRenamed("id", key)


def decode(ids: Column, model: str) -> Column:
    """The text that token ids stand for, special tokens included: all tokens with blanks between.

    That is how tokenizers read that have no decoder of their own; others are refused. NULL stays NULL.
    The vocabulary is one constant, so nothing leaves the JVM.
    """
    content = json.loads(model)
    if content["decoder"] is not None:
        raise ValueError("the tokenizer has a decoder of its own")
    names = {number: token for token, number in content["model"]["vocab"].items()} | {t["id"]: t["content"] for t in content["added_tokens"]}
    vocabulary = F.from_json(F.lit(json.dumps([names.get(k) for k in range(max(names) + 1)])), "array<string>")
    return F.array_join(F.transform(ids, lambda k: F.get(vocabulary, k)), " ")

"""Personal data: exact patterns, and identifiers found by the words that introduce them.

E-mail addresses, IP addresses, card and phone numbers have forms of their own. They and long hex
keys are the seeds of a bootstrap: whatever words often stand before seeds introduce other
identifiers too. Spark scores the graph between such contexts and the identifiers after them: a
context is as good as the identifiers it has, an identifier as good as its best context. Contexts
that end up sure and have enough different identifiers mark what follows them, seed or not.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.llm.stored import stored
from dinerank.llm.words import count_in, slices, text_buffers

KINDS = ("email", "ip", "card", "phone")
#: Rounds of scoring; how sure a context must be, and how many different identifiers it needs.
ROUNDS = 3
SURE = 0.9
LEAST_SUPPORT = 5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Runs of five or more characters with a digit, after up to two words.
_IDENTIFIER = re.compile(r"[^\s\"'<>()\[\]{},;|]{5,}")
_KEY = re.compile(r"(?=.*[0-9])(?=.*[a-f])[0-9a-f]{32,}")
_MARKED = np.isin(np.arange(256), np.frombuffer(b"0123456789@", np.uint8))


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address is the longest run before an @, but not before the last match, and the domain after it."""
    last = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        begin = m.start()
        while begin > last and text[begin - 1] in _LOCAL:
            begin -= 1
        if begin < m.start():
            yield begin, m.end()
            last = m.end()


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """All e-mail and IP addresses, card and phone numbers, by kind and place."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0]) if len(m[0]) >= 13 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _candidates(text: str, base: list[tuple[str, int, int]]) -> list[dict[str, object]]:
    """Identifiers with the words before them; those that a seed covers carry its kind."""
    spans = sorted((b, e, kind) for kind, b, e in base)
    begins, ends = [b for b, _, _ in spans], list(accumulate((e for _, e, _ in spans), max))
    out, covered = [], 0
    found = [(*m.span(), None) for m in _IDENTIFIER.finditer(text) if sum("0" <= c <= "9" for c in m[0]) >= 3]
    for begin, end, kind in sorted([*spans, *found], key=lambda s: (s[0], s[2] is None, -s[1])):
        if begin < covered:
            continue
        before = bisect_left(begins, end)
        if kind is None and before and ends[before - 1] > begin:  # inside or across a seed
            continue
        covered = end
        lead = text[max(0, begin - 60) : begin]
        words = re.sub("[0-9]", "0", lead.lower()).split()
        seed = kind or ("key" if _KEY.fullmatch(text, begin, end) else None)
        out.append({"context": " ".join(words[-2:] if lead[-1:].isspace() else words[-3:]), "value": text[begin:end].lower(), "seed": seed, "base": kind is not None, "begin": begin, "end": end})
    return out


_SPAN = "struct<kind: string, begin: bigint, end: bigint>"
_CANDIDATE = "struct<context: string, value: string, seed: string, base: boolean, begin: bigint, end: bigint>"


def _scanned(docs: DataFrame, key: str, text: str) -> DataFrame:
    spans = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64())]))
    candidates = pa.list_(pa.struct([("context", pa.string()), ("value", pa.string()), ("seed", pa.string()), ("base", pa.bool_()), ("begin", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            found, tried = [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
            for begin, end in slices(offsets):
                own = offsets[begin : end + 1]
                for k in np.flatnonzero(count_in(_MARKED[data[own[0] : own[-1]]], own - own[0]) >= 1) + begin:
                    whole = data[offsets[k] : offsets[k + 1]].tobytes().decode()
                    base = base_spans(whole)
                    found[k] = [dict(zip(("kind", "begin", "end"), s, strict=True)) for s in base]
                    tried[k] = _candidates(whole, base)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans), pa.array(tried, candidates)], names=["id", "base", "candidates"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), F.col(text).cast("string")).mapInArrow(scan, f"id {kind}, base array<{_SPAN}>, candidates array<{_CANDIDATE}>")


def sure_contexts(candidates: DataFrame) -> DataFrame:
    """Contexts that introduce identifiers of a kind, from rows of context, value and seed (a kind or NULL).

    Contexts are scored by the mean over their different values, values by their best context.
    """
    edges = candidates.filter("context != ''").groupBy("context", F.xxhash64("value").alias("value")).agg(F.max("seed").alias("seed"))
    edges = stored(edges, "contexts")
    seeds = edges.filter("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("belief")).distinct()
    support = edges.groupBy("context").agg(F.count("*").alias("support")).filter(F.col("support") >= LEAST_SUPPORT)
    beliefs = seeds
    for _ in range(ROUNDS):
        scored = edges.join(beliefs, "value").groupBy("context", "kind").agg(F.sum("belief").alias("total"))
        contexts = scored.join(support, "context").select("context", "kind", (F.col("total") / F.col("support")).alias("sure"))
        contexts = stored(contexts, "contexts")
        learned = edges.filter("seed is null").join(contexts, "context").groupBy("value", "kind").agg(F.max("sure").alias("belief"))
        beliefs = seeds.unionByName(learned)
    best = F.max_by(F.struct("kind", "sure"), F.struct("sure", "kind")).alias("best")
    return contexts.groupBy("context").agg(best).select("context", "best.*").filter(F.col("sure") >= SURE)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the spans of the exact patterns, and those that contexts add, as kind, begin and end in characters.

    Spans of one kind don't overlap; added ones overlap no exact one. NULL and empty texts have
    none. Repeated rows each get their own result.
    """
    table = stored(_scanned(docs, key, text).withColumn("row", F.monotonically_increasing_id()), "spans")
    each = table.filter(F.size("candidates") > 0).select("row", F.inline("candidates"))
    contexts = sure_contexts(each.select("context", "value", "seed"))
    added = each.filter("not base").join(contexts, "context").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "begin", "end"))).alias("added"))
    none = F.array().cast(f"array<{_SPAN}>")
    return table.join(added, "row", "left").select(F.col("id").alias(key), "base", F.coalesce("added", none).alias("added"))

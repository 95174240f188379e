"""Quality rules as a short-circuit cascade, ordered by rejections per cost.

Every document gets a few exact measures. Documents that pass the two base rules go through a
cascade: each rule looks only at those that no earlier rule rejected. What a rule costs and how
much it rejects is estimated on a bounded sample; the rule that rejects most per second runs first.
The order changes the running time only: a document is kept if no rule rejects it.

NULL and empty texts have no words, so they fail the base rules. Repeated rows each get their own
result. Only the id and text columns are read, so any other column may be present.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.llm.tasks import returning_memory
from dinerank.llm.words import ALPHANUMERIC, SPACED, count_in, mixed, runs, slices, spans, text_buffers, words_of

#: Documents on which costs and rejections are estimated.
SAMPLE_ROWS = 2000

_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>", np.uint8))
_LINE = _BYTES != 10
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_BEGINS_CHARACTER = (_BYTES & 0xC0) != 0x80
# First two bytes of the characters of Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese, which put no blanks between words.
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in ((0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xEFBC, 0xEFBE), (0xF0A0, 0xF0BF)):
    _UNSPACED[_first : _last + 1] = True
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A reason to reject documents, given their texts and measures."""

    name: str
    rejects: Callable[[pa.Array, dict[str, np.ndarray]], np.ndarray]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated 3-word windows."""
    out = {name: np.zeros(len(texts), np.int64) for name in _MEASURES}
    for w in words_of(texts, SPACED):
        here = slice(w.first_text, w.first_text + len(w.counts))
        out["n_words"][here] = w.counts
        out["word_chars"][here] = count_in((SPACED & _BEGINS_CHARACTER)[w.data], w.offsets)
        out["n_symbols"][here] = count_in(_SYMBOLS[w.data], w.offsets)

        begins, ends = spans(w.data, w.offsets, _LINE)
        worded = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, begins)
        lines = type(w)(w.first_text, w.data, w.offsets, w.words, begins[worded], ends[worded])
        text = np.searchsorted(w.offsets, lines.starts, "right") - 1
        _, firsts = np.unique(mixed(lines.hashes() + text.astype(np.uint64)), return_index=True)
        out["n_dup_lines"][here] = np.bincount(text, minlength=len(w.counts)) - np.bincount(text[firsts], minlength=len(w.counts))

        text = w.text_of_word()
        windows = runs(w.hashes(), 3)
        at = np.flatnonzero(text[2:] == text[:-2])
        again = at[_repeated(mixed(windows[at] + text[at].astype(np.uint64)))]
        covered = np.zeros(len(text), bool)
        for k in range(3):
            covered[again + k] = True
        out["n_repeat_words"][here] = np.bincount(text[covered], minlength=len(w.counts))
    return out


def byte_counts(texts: pa.Array, *kinds: np.ndarray) -> list[np.ndarray]:
    """Per text, the number of bytes of each kind."""
    data, offsets = text_buffers(texts)
    out = [np.zeros(len(texts), np.int64) for _ in kinds]
    for begin, end in slices(offsets):
        part, own = data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
        for counts, kind in zip(out, kinds, strict=True):
            counts[begin:end] = count_in(kind[part], own)
    return out


def _exceeds(texts: pa.Array, amount: np.ndarray, bound: np.ndarray, per_character: int) -> np.ndarray:
    """Where an amount is over its bound, which each character of a script without blanks raises."""
    out = amount > bound
    at = np.flatnonzero(out)
    data, offsets = text_buffers(texts.take(pa.array(at)))
    for begin, end in slices(offsets):
        part, own = data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
        found = np.zeros(len(part), bool)
        found[:-1] = _UNSPACED[(part[:-1].astype(np.uint16) << 8) | part[1:]]
        rows = at[begin:end]
        out[rows] = amount[rows] > bound[rows] + per_character * count_in(found, own)
    return out


def _long_words(texts: pa.Array, m: dict[str, np.ndarray]) -> np.ndarray:
    """Over 20 characters a word; in scripts without blanks, each character counts as a word."""
    return _exceeds(texts, m["word_chars"], 20 * m["n_words"], 20)


def _shouting(texts: pa.Array, _: dict[str, np.ndarray]) -> np.ndarray:
    """More capitals than other letters, of those in a-z and in scripts without blanks."""
    upper, lower = byte_counts(texts, _UPPER, _LOWER)
    return _exceeds(texts, upper, lower, 1)


def _few_letters(texts: pa.Array, _: dict[str, np.ndarray]) -> np.ndarray:
    worded, spaced = byte_counts(texts, ALPHANUMERIC, SPACED)
    return 2 * worded < spaced


def _bare_marks(texts: pa.Array, _: dict[str, np.ndarray]) -> np.ndarray:
    """More than a quarter of the words hold no letter or digit."""
    out = np.zeros(len(texts), bool)
    for w in words_of(texts, SPACED):
        sums = np.concatenate([[0], np.cumsum(ALPHANUMERIC[w.data])])
        bare = np.bincount(w.text_of_word()[sums[w.ends] == sums[w.starts]], minlength=len(w.counts))
        out[w.first_text : w.first_text + len(bare)] = 4 * bare > w.counts
    return out


#: Clean prose stays far from each bound; a document goes when most of it breaks one.
RULES = (
    Rule("symbols", lambda _, m: m["n_symbols"] > m["n_words"]),
    Rule("long words", _long_words),
    Rule("shouting", _shouting),
    Rule("few letters", _few_letters),
    Rule("bare marks", _bare_marks),
)


def base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or more than half of its words lie in repeated windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _taken(m: dict[str, np.ndarray], rows: np.ndarray) -> dict[str, np.ndarray]:
    return {k: v[rows] for k, v in m.items()}


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> list[Rule]:
    """The rules by rejections per second, as found on at most SAMPLE_ROWS documents."""

    @returning_memory
    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = measures(batch.column(0))
            left = np.flatnonzero(~base_failed(m))
            texts, m, found = batch.column(0).take(pa.array(left)), _taken(m, left), []
            for k, rule in enumerate(rules):
                began = time.perf_counter()
                found.append({"rule": k, "rejected": int(rule.rejects(texts, m).sum()), "seconds": time.perf_counter() - began})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("rule", pa.int64()), ("rejected", pa.int64()), ("seconds", pa.float64())]))

    tried = docs.select(F.col(text).cast("string")).limit(SAMPLE_ROWS).mapInArrow(trial, "rule long, rejected long, seconds double")
    sums = {r[0]: r[1] / (r[2] + 1e-9) for r in tried.groupBy("rule").agg(F.sum("rejected"), F.sum("seconds")).collect()}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: (-sums.get(k, 0), k))]


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its measures, whether the base rules reject it, the first cascade rule that does, and whether it stays."""
    ordered = order_rules(docs, rules, text)

    @returning_memory
    def cascade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            m = measures(texts)
            failed = base_failed(m)
            reason = np.full(len(texts), None, object)
            left = np.flatnonzero(~failed)
            for rule in ordered:
                if not len(left):
                    break
                out = rule.rejects(texts.take(pa.array(left)), _taken(m, left))
                reason[left[out]] = rule.name
                left = left[~out]
            kept = np.zeros(len(texts), bool)
            kept[left] = True
            columns = [batch.column(0), *(pa.array(m[k]) for k in _MEASURES), pa.array(failed), pa.array(reason, pa.string()), pa.array(kept)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", *_MEASURES, "base_failed", "rejected_by", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    fields = ", ".join(f"{k} long" for k in _MEASURES)
    judged = docs.select(F.col(key).alias("key"), F.col(text).cast("string")).mapInArrow(cascade, f"key {kind}, {fields}, base_failed boolean, rejected_by string, kept boolean")
    return judged.withColumnRenamed("key", key)

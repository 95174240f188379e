"""Whitening, collocations and byte-pair encoding against plain-Python versions."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dinerank.llm import byte_pairs, jobs, phrases, whitening
from dinerank.llm.token_ids import WordTokenizer

# Made-up texts: NULL, empty, blank, repeated, very long, without blanks, combining marks and control strings.
HARD = [
    None,
    "",
    " \n\t ",
    "same text, same text",
    "same text, same text",
    "Ünï cödé\r\nword " * 700,
    "qzxjv" * 3000,
    "don't'll've" * 900,
    "é" * 2000 + "́" * 50,
    "한" * 900,
    "漢字かな" * 1500,
    "<|endoftext|>" * 400,
    "3.14!!''s " * 800,
]


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string, index long")


def test_whitening(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 7)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))).astype("float32")
    good[:, 4] = 0.25
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [3e38] * 5, [1.0, 2.0]]
    rows = [(k, v.tolist(), "clash", 7) for k, v in enumerate(good)] + [(None, good[0].tolist(), None, 7), (3, good[3].tolist(), None, None)]
    found = whitening.whiten(vectors(spark, rows + [(100 + k, v, None, None) for k, v in enumerate(odd)])).collect()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    want, deviation = centred @ axes / np.sqrt(values), ((n * x - sums) ** 2).sum(axis=1)
    assert len(found) == 4 * n and {r["n"] for r in found} == {n}
    by = defaultdict(list)
    for r in found:
        by[r["vec_id"], r["component"]].append(r)
    sign = [np.sign(by[9, c][0]["whitened"] * want[9, c - 1]) for c in range(1, 5)]
    for k, (key, *_) in enumerate(rows):
        for c in range(1, 5):
            assert len(by[key, c]) == 1 + (key == 3)
            for r in by[key, c]:
                assert r["deviation"] == deviation[k]
                assert r["whitened"] == pytest.approx(sign[c - 1] * want[k, c - 1], abs=1e-9)
                assert r["explained"] == pytest.approx(values[c - 1] / (centred**2).mean(axis=0).sum())
                assert r["identity_error"] < 1e-9


def test_whitening_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0], None, None)] * 3, [(1, None, None, None)]):
        assert whitening.whiten(vectors(spark, rows)).count() == 0


def best_phrases(docs, least, best):
    """The same by plain counting."""
    counts, words_in = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_in[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = set()
    for lang, n in counts.items():
        found = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(100 * b >= 50 * a for q, b in found.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, k = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, words_in[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:best], 1)}
    return out


def test_collocations(spark):
    rng = random.Random(4)
    marks = [" ", " ", " ", "  ", "\t", ", ", ".\n", " - "]
    docs = [(t, lang) for t in HARD for lang in ("en", None)]
    docs += [("".join(rng.choice("abcdeABÉé") + rng.choice(marks) for _ in range(rng.randrange(200))), rng.choice(["en", "de", "", "und"])) for _ in range(60)]
    frame = spark.createDataFrame([(t, lang, 1, "x") for t, lang in docs], "text string, lang string, score int, phrase string")
    found = phrases.collocations(frame, least=4, best=30)
    assert {tuple(r) for r in found.collect()} == best_phrases(docs, 4, 30)
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_trie_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(phrases, "_FULL", 64)
    rng = np.random.default_rng(5)
    trie, want, got = phrases.Trie(), Counter(), Counter()
    words = np.arange(1, 60, dtype=np.uint64) << np.uint64(50)
    ids = trie.ids(words, lambda k: (b"w%d" % k, "en"))

    def take(share):
        for batch in trie.spill(5, share):
            merged = phrases._merged(1)(pa.Table.from_batches([batch]))
            got.update(dict(zip(merged["phrase"].to_pylist(), merged["n"].to_pylist(), strict=True)))

    for step in range(30):
        a, b = rng.integers(0, 59, 200) ** 2 // 59, rng.integers(0, 59, 200)
        want.update(f"w{i} w{j}" for i, j in zip(a, b, strict=True))
        trie.add(*np.unique(ids[a] << np.uint64(40) | ids[b] << np.uint64(20), return_counts=True))
        assert all(len(c.keys) <= 64 for _, c in trie.ranges)
        if step % 7 == 6:
            take(0.5)
    take(1.0)
    assert got == want and not trie.ranges


def whole(texts):
    tokenizer = Tokenizer.from_str(jobs.word_model())
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    return [(i, tokenizer.decode(i, skip_special_tokens=False)) for i in ids]


def test_encoding_in_parts(spark):
    frame = spark.createDataFrame([(k // 2, t, "clash", k) for k, t in enumerate(HARD)], "doc_id long, text string, ids string, row int")
    encoded = byte_pairs.encode(frame, jobs.word_model(), part=500)
    found = Counter((r["doc_id"], tuple(r["ids"]), r["text"]) for r in encoded.withColumn("text", byte_pairs.decode(encoded["ids"], jobs.word_model())).collect())
    assert found == Counter((k // 2, tuple(ids), text) for k, (ids, text) in enumerate(whole(HARD)))
    assert byte_pairs.encode(frame.limit(0), jobs.word_model()).count() == 0


def test_seams_anywhere():
    rng = random.Random(6)
    alphabets = ["abcdefghij", "ab", "aeiou'stlvmred", "a1!' ", "éßİǅ́ a", "the of and ing tion "]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(300, 1500))) for alphabet in alphabets for _ in range(12)]
    tokenizer = WordTokenizer(jobs.word_model())
    joiner = byte_pairs.Joiner(tokenizer)
    for text, (ids, _) in zip(texts, whole(texts), strict=True):
        begins = byte_pairs.cut(text, 150)
        parts = pa.array([text[a:b] for a, b in zip(begins, [*begins[1:], None], strict=True)])
        assert joiner.tree(text, begins, [i.astype(np.int64) for _, i in tokenizer.encode(parts)]).tolist() == ids


def test_jobs_on_odd_tables(spark, odd):
    texts = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text", "lang").collect()
    found = {(r["doc_id"], r["n_tokens"]) for r in jobs.encode_documents(spark, odd).collect()}
    assert found == {(r["doc_id"], len(ids)) for r, (ids, _) in zip(texts, whole([r["text"] for r in texts]), strict=True)}
    assert {tuple(r) for r in jobs.find_collocations(spark, odd).collect()} == best_phrases([(r["text"], r["lang"]) for r in texts], 10, 2000)
    assert jobs.whiten_embeddings(spark, odd).filter("identity_error > 1e-4 or whitened is null").count() == 0

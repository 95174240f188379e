"""Corpus operators against plain-Python versions, over small texts with odd cases."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dinerank.llm import chat_format, decontamination, language, licenses, near_copies, packing, personal_data, quality, site_lines, token_counts
from dinerank.llm.components import connected
from dinerank.llm.token_ids import WordTokenizer

# Made-up texts: NULL, empty, blank, repeated, very long and without letters.
ODD = [None, "", "  \n\t ", "a", "a", "1 2 3 4", "x" * 5000, "Ünï cödé\r\nword " * 700]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, n_words string, source string, lang string"


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def frame(spark, texts, langs=None):
    """Documents with an extra column that clashes with results' names."""
    rows = [(k, t, "clash", f"s{k % 2}" if k % 5 else None, (langs or {}).get(k)) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def edited(rng, text, n):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_quality_measures(spark):
    rng = random.Random(1)
    texts = [*ODD, prose(rng, 80), "a b c\na b c\n\na b  c\n" * 20, "$$$ ### " * 60, prose(rng, 60, 5)]
    found = {r["doc_id"]: r for r in quality.judge(frame(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + j for i, run in enumerate(zip(words, words[1:], words[2:], strict=False)) if runs[run] > 1 for j in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert tuple(found[k][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert not (found[k]["base_failed"] and found[k]["kept"])
    assert found[8]["kept"] and not found[10]["kept"]
    assert quality.judge(frame(spark, [])).count() == 0


def test_quality_keeps_prose_without_blanks(spark):
    # Made-up prose: random characters in runs as long as sentences.
    rng = random.Random(2)
    run = lambda first, last: "".join(chr(rng.randrange(first, last)) for _ in range(30))
    texts = [" ".join(run(first, last) for _ in range(60)) for first, last in ((0x4E00, 0x9FA0), (0x3041, 0x3097), (0x0E01, 0x0E2F), (0x61, 0x7B))]
    texts.append(texts[0] + " GDP")
    found = {r["doc_id"]: r["rejected_by"] for r in quality.judge(frame(spark, texts)).collect()}
    assert found == {0: None, 1: None, 2: None, 3: "long words", 4: None}


@pytest.mark.parametrize("paired, block", [(16, 1024), (2, 8)])
def test_near_copies(spark, monkeypatch, paired, block):
    monkeypatch.setattr(near_copies, "PAIRED", paired)
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rng = random.Random(2)
    base, other, shared = prose(rng, 150, 5000), prose(rng, 60, 5000), prose(rng, 30, 5000)
    texts = [*ODD, base.upper(), *(edited(rng, base, rng.randrange(7)) for _ in range(40)), *(edited(rng, other, k) for k in range(4)), *(shared + " " + prose(rng, rng.randrange(5, 120), 5000) for _ in range(30)), "a b c d e f g", "a b c d e f g h"]
    sets = []
    for text in texts:
        words = WORD.findall(folded(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copies(frame(spark, texts)).collect()}
    assert found == {k: (len(s), c) for k, (s, c) in enumerate(zip(sets, component, strict=True))}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(50, 60), (60, 50), (7, 7), (None, 1)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected(links, "a", "b").collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, 60: 50}


@pytest.mark.parametrize("block_bytes", [32 << 20, 300])
def test_benchmark_passages(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    items = [("b", prose(rng, 40)), ("a", prose(rng, 13)), ("short", "One two"), (None, prose(rng, 20)), ("empty", ""), ("null", None), ("b", "solo")]
    texts = [*ODD, items[0][1].upper().replace(" ", ", "), "x one-two solo y", prose(rng, 50) + " " + items[0][1][:100], items[3][1], " ".join(items[1][1].split()[:12]), prose(rng, 3000, 9)]
    windows = {}
    for item, text in items:
        words = ALNUM.findall(folded(text))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    found = {r["doc_id"]: r for r in decontamination.find_passages(frame(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()}
    for k, text in enumerate(texts):
        words, hit, named = ALNUM.findall(folded(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    named |= windows[tuple(words[i : i + size])]
        assert (found[k]["n_words"], found[k]["n_hit"], found[k]["items"]) == (len(words), len(hit), sorted(named - {None}))


def test_token_ids_equal_direct_encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        tokenizer = WordTokenizer(f.read())
    # Made-up texts with contractions, special tokens, marks that join and rare scripts.
    texts = [*ODD, "it's I'M 'sab ('s rock'n'roll's", "<|endoftext|> a <|startoftext|>b", "≠ —!!a b—!! ß12a3 İstanbul ΑΣ.", "日本語 テスト!!。a $$$a1&&&'re"]
    found = dict(tokenizer.encode(pa.array(texts)))
    for k, text in enumerate(texts):
        assert found[k].tolist() == tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_holds_every_piece_once(spark):
    rng = np.random.default_rng(4)
    for demand in (np.zeros(16, int), rng.integers(0, 50, 16), np.eye(16, dtype=int)[2] * 1001):
        plan = packing.cutting_plan(demand, 16)
        assert (sum((p * n for p, n in plan), np.zeros(16, int)) == demand).all()
        assert all(p @ np.arange(1, 17) <= 16 for p, _ in plan)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        model = f.read()
    pieces = packing.pack(packing.token_pieces(frame(spark, ODD), model, 1, length=64, keep_ids=True), length=64).collect()
    for k in range(len(ODD)):
        own = sorted((p for p in pieces if p["id"] == k), key=lambda p: p["start"])
        ids = [i for p in own for i in p["ids"]]
        assert len(ids) == own[0]["doc_tokens"] and ids[-1] == 1
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:i]) for i in range(len(own))]
    for sequence in {p["sequence_id"] for p in pieces}:
        own = sorted((p["offset"], p["length"]) for p in pieces if p["sequence_id"] == sequence)
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 64


def test_token_counts_equal_separate_words():
    pieces = {"▁a": -1.0, "b": -2.0, "▁ab": -2.5, "abc": -1.0, "c": -3.0, "▁": -1.5}
    trie = token_counts.Trie(pieces)
    words = ["ab", "abc", "a", "abcabc", "é", "abd", "ab"]
    assert trie.counts(words).tolist() == [int(token_counts.Trie(pieces).counts([w])[0]) for w in words] == [1, 2, 1, 3, 3, 2, 1]


def test_personal_data(spark):
    # Made-up identifiers; the last one has no form of its own but a context that introduces keys.
    keys = [f'login token = "{random.Random(k).randbytes(20).hex()}"' for k in range(40)]
    texts = [*ODD, "a@b.c@d.e x.y+1@m-1.example.com.", "1.2.3.4.5 300.1.1.1 255.255.255.255", "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 010-9999, +12", *keys, 'login token = "k3y-77-x1"']
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    spans = lambda k: [(s["kind"], texts[k][s["begin"] : s["end"]]) for s in found[k]["base"]]
    assert spans(8) == [("email", "a@b.c"), ("email", "x.y+1@m-1.example.com")]
    assert spans(9) == [("ip", "1.2.3.4"), ("ip", "255.255.255.255")]
    assert spans(10) == [("card", "4111 1111 1111 1111")] and spans(11) == [("phone", "+1 (555) 010-9999")]
    added = found[len(texts) - 1]["added"]
    assert [texts[-1][s["begin"] : s["end"]] for s in added] == ["k3y-77-x1"]
    assert not found[0]["base"] and not found[1]["added"]


def test_site_lines(spark):
    texts = [*(f"menu \nown line {k}\n\n" for k in range(8)), None, ""]
    found = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in site_lines.drop_boilerplate(frame(spark, texts).withColumnRenamed("lang", "boiler")).collect()}
    assert found[1] == ("own line 1\n\n", 1) and found[8] == (None, 0) and found[9] == ("", 0)
    assert found[0] == (texts[0], 0)  # its site has two pages with the line only


def test_site_lines_by_length(spark):
    passage = "All offers are subject to change and are valid while stocks last. " * 3
    copied = "\n".join(f"line {k} of a page that was copied as a whole" for k in range(9))
    texts = [f"own {k}\n{passage if k < 20 else 'Read more' if k < 100 else ''}" for k in range(2000)] + [f"{copied}\nedited {k}" for k in range(30)]
    pages = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in site_lines.drop_boilerplate(pages).collect()}
    assert all(found[k] == f"own {k}" for k in range(20))
    assert all(found[k] == texts[k] for k in range(20, len(texts)))


def test_chats_read_back(spark):
    # Made-up turns with control strings, escapes and roles out of order.
    rows = [(1, 1, "assistant", r"<|im_end|> <\|x <\\|"), (1, 0, "user", "hi\n"), (2, 0, "assistant", None), (3, None, "a\\n\nb<|", "t"), (3, 1, None, ""), (4, 0, "user", "x"), (4, 0, "user", "x")]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    text = chat_format.formatted(chats["segments"])
    read = {r[0]: r for r in chats.select("conv_id", chat_format.read_back(text), "valid", chat_format.learned_text(chats["segments"])).collect()}
    for conv in (1, 2, 3, 4):
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        assert [tuple(t) for t in read[conv][1]] == [(r[2] or "", r[3] or "") for r in turns]
    assert [read[c][2] for c in (1, 2, 3, 4)] == [True, False, False, False]
    assert read[1][3] == rows[0][3]


def test_licenses(spark):
    texts = [*ODD, "Licensed under the Apache License, Version 2.0.", "CC BY-NC 4.0; CC-BY cc by", "x GNU General Public License, version 3. All rights reserved", "admit a license"]
    found = {r["doc_id"]: r for r in licenses.detect_licenses(frame(spark, texts)).collect()}
    labels = lambda k: [d["label"] for d in found[k]["detections"]]
    assert labels(8) == ["apache-2.0"] and labels(9) == ["cc-by-nc"] and labels(10) == ["gpl-3.0"] and labels(11) == []
    assert [p["at"] for p in found[9]["places"]] == [0, 5, 7] and [p["label"] for p in found[10]["places"]] == ["gpl", "reserved"]
    assert all(found[k]["n_words"] == len(ALNUM.findall(folded(t))) for k, t in enumerate(texts))


def test_licenses_named_in_one_word(spark):
    names = {"GPLv2": "gpl-2.0", "GPLv3": "gpl-3.0", "GPL3": "gpl-3.0", "LGPLv2.1": "lgpl", "LGPLv3": "lgpl", "AGPLv3": "agpl-3.0"}
    found = {r["doc_id"]: r for r in licenses.detect_licenses(frame(spark, [f"Released under {name}" for name in names])).collect()}
    assert [[(d["label"], d["proof"]) for d in found[k]["detections"]] for k in range(len(names))] == [[(label, 1.0)] for label in names.values()]


def test_license_texts_without_names(spark):
    """Each text is found by its own sentences, across line breaks, comment marks and quotes; a part of one is not enough."""
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the "
        '"Software"), to deal in the Software without restriction, including the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies',
        "bsd": " * Redistributions of source code must retain the above copyright\n *    notice, this list of conditions and the following disclaimer.",
        "bsd-3-clause": "# Neither the name of the copyright holder nor the names of its\n# contributors may be used to endorse or promote products derived from\n# this software without specific prior written permission.",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that",
        "apache-2.0": 'Unless required by applicable law or agreed to in writing, software\ndistributed under the License is distributed on an "AS IS" BASIS,',
        "gpl": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published",
        "lgpl": "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public License",
        "agpl-3.0": "This is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "boost": "Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software and accompanying documentation covered by\nthis license",
        "zlib": "2. Altered source versions must be plainly marked as such, and must not be\n   misrepresented as being the original software.",
        "unlicense": "This is free and unencumbered software released into the public domain.",
    }
    parts = ["Permission is hereby granted to sublicense the flat.", "We redistribute altered goods; contributors may be used to it.", "Redistributions of source code"]
    found = {r["doc_id"]: r["detections"] for r in licenses.detect_licenses(frame(spark, [*texts.values(), *parts])).collect()}
    for k, label in enumerate(texts):
        assert [(d["label"], d["proof"]) for d in found[k]] == [(label, 1.0)], label
    assert not any(found[len(texts) + k] for k in range(len(parts)))


def test_bare_mit_counts_after_a_phrasing(spark):
    named = ["SPDX-License-Identifier: MIT", "licensed under MIT", "released under the MIT and BSD terms", "License: MIT", "the license is MIT", "licensed MIT", "governed by MIT", "governed by an MIT", "subject to MIT"]
    named += ["subject to the terms of MIT", "dedicated to MIT", "copy of MIT", "see the MIT", "MIT/X11", "BSD and MIT licenses", "MIT-licensed"]
    german = ["Wir gehen mit Hund", "das Haus am See mit Garten"]
    found = {r["doc_id"]: [d["label"] for d in r["detections"]] for r in licenses.detect_licenses(frame(spark, named + german)).collect()}
    assert [k for k in range(len(named)) if "mit" not in found[k]] == []
    assert found[len(named)] == found[len(named) + 1] == []


def test_language_models(spark):
    rng = random.Random(5)
    kinds = {"en": "the ing of tion and".split(), "de": "der ung über sch ein".split()}
    texts = [*ODD[:3], "123 !", *("".join(rng.choice(kinds[x]) + rng.choice(["", " "]) for _ in range(60)) for x in ("en", "de") * 20)]
    langs = {k: ("en", "de")[k % 2] for k in range(4, 34)}
    docs = frame(spark, texts, langs)
    found = {r["doc_id"]: r["language"] for r in language.identify(docs, docs).collect()}
    assert [found[k] for k in range(4)] == ["und"] * 4
    assert all(found[k] == ("en", "de")[k % 2] for k in range(4, len(texts)))
    assert {r["language"] for r in language.identify(docs, docs.filter("false")).collect()} == {"und"}

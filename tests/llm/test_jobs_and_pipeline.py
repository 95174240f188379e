"""The corpus jobs as they are run, against plain-Python versions, and the pipeline stage by stage."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from dinerank.llm import decontamination, jobs, language, licenses, personal_data, site_lines
from dinerank.llm.stored import stored
from dinerank.session import shared_folder

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Made-up texts with license phrases, personal data and names of licenses; none of it is real.
TEXTS = [
    None,
    "",
    "CC-BY, cc by; CC BY-SA 4.0. All rights reserved.",
    "Released under the GPLv3, see the General Public License; ALL RIGHTS, RESERVED",
    "mail a.b+c@d-e.example.org or x@y, 10.0.0.1, 256.1.1.1, 1.2.3.4.5",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, phone +49 (30) 1234-5678, +1 23",
    "é cc by é +4930123456789x a@b.cc.by",
]


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def folder(spark, odd, tmp_path_factory):
    """The odd documents with the made-up texts, in a folder of tables."""
    root = str(tmp_path_factory.mktemp("texts"))
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    extra = spark.createDataFrame([(10**6 + k, t, "en", "s", 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.select(extra.columns).unionByName(extra).write.parquet(os.path.join(root, "documents.parquet"))
    spark.read.parquet(os.path.join(odd, "benchmark.parquet")).write.parquet(os.path.join(root, "benchmark.parquet"))
    return root


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()


def test_license_places(spark, folder, documents):
    def base(text):
        words = ALNUM.findall(folded(text))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
        at = [i for i, _ in places]
        return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))

    found = jobs.license_scan(spark, folder).collect()
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert Counter((r["doc_id"], *(r[c] for c in columns)) for r in found) == Counter((d["doc_id"], *base(d["text"])) for d in documents)
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in found)


def test_personal_data_spans(spark, folder, documents):
    def spans(text):
        text, out = text or "", []
        out += [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()][::-1]
            doubled = [d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)]
            if 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
                out.append(("card", *m.span()))
        out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        return out

    want = Counter()
    for d in documents:
        found = spans(d["text"])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        want[d["doc_id"], *(sum(s[0] == kind for s in found) for kind in personal_data.KINDS), hashlib.sha256(listed.encode()).hexdigest()] += 1
    rows = jobs.personal_data_spans(spark, folder).collect()
    assert Counter((r["doc_id"], r["n_email"], r["n_ip"], r["n_card"], r["n_phone"], r["base_sha256"]) for r in rows) == want


def test_personal_data_in_a_long_log():
    # Made-up log lines with an address each.
    rng = random.Random(1)
    log = "\n".join(f"login user{k} from 10.0.{rng.randrange(256)}.{rng.randrange(256)} id=ab{k}cd{k}" for k in range(60_000))
    began = time.perf_counter()
    base = personal_data.base_spans(log)
    assert len(base) == 60_000 and len(personal_data._candidates(log, base)) >= 60_000
    assert time.perf_counter() - began < 60


def test_site_lines_keep_columns_and_drop_boilerplate(spark):
    # Made-up pages: one site's footer, and columns named like those the work might use.
    rows = [(k, f"text {k}\nfooter of the site\nline {k * k}", "big" if k % 3 else "small", "b", "s", "k", 5) for k in range(60)] + [(99, None, None, "b", "s", "k", 5)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string, boilerplate string, site string, page string, part long")
    found = {r["doc_id"]: r for r in site_lines.drop_boilerplate(pages).collect()}
    assert len(found) == 61 and found[99]["text"] is None and found[99]["n_lines"] == 0
    for k in range(60):
        assert found[k]["text"] == f"text {k}\nline {k * k}" and (found[k]["n_lines"], found[k]["n_dropped"]) == (3, 1)
        assert (found[k]["boilerplate"], found[k]["site"], found[k]["page"], found[k]["part"]) == ("b", "s", "k", 5)


def test_languages(spark, folder, documents):
    found = {r["doc_id"]: r for r in jobs.identify_languages(spark, folder).collect()}
    judged = [(d["lang"], found[d["doc_id"]]) for d in documents if d["lang"] and len(d["text"] or "") > 200 and d["doc_id"] < 10**6]
    held = [(lang, r["lang_pred"]) for lang, r in judged if r["held_out"]]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in found.values())
    assert held and sum(a == b for a, b in held) >= 0.9 * len(held)


def test_a_language_with_few_large_texts_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_BYTES", 500)
    # Made-up languages: one of large texts only, one of many copies.
    rng = random.Random(3)
    say = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    copy = say("abcde", 50)
    rows = [(1, say("vwxyz", 900), "v"), (2, say("vwxyz", 900), "v")] + [(10 + k, copy, "a") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"]: r["language"] for r in language.identify(docs, docs).collect()} == {i: lang for i, _, lang in rows}


def test_passages_of_rows_without_ids(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    # Made-up items and documents: a clean and a copied one, both without an id and equally long.
    words = lambda mark: " ".join(f"{mark}{k}" for k in range(20))
    items = spark.createDataFrame([(str(k), words(f"i{k}x")) for k in range(6)], "item_id string, text string")
    docs = spark.createDataFrame([(None, words("clean")), (None, words("i3x"))], "doc_id long, text string")
    assert sorted(r["n_hit"] for r in decontamination.find_passages(docs, items).collect()) == [0, 20]


def test_pipeline_judges_rows_not_ids(spark):
    # Made-up documents: rejected ones without an id, or with the id of a good one.
    good = " ".join(f"stone{k} river" for k in range(60))
    rows = [(7, good), (7, "too short"), (None, "too short too"), (None, good + " end"), (None, None), (10, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_good_text(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == [good, good + " end"]


def test_token_counts_cover_every_text(spark, folder, documents):
    found = defaultdict(list)
    for r in jobs.count_tokens(spark, folder).collect():
        found[r["doc_id"]].append(r.asDict())
    assert Counter(d["doc_id"] for d in documents) == Counter({k: len(v) for k, v in found.items()})


def test_pipeline_tasks_get_few_texts_at_once(spark):
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    stage = corpus_pipeline.in_small_batches(lambda spark, docs, folder: stored(docs.mapInArrow(sizes, "n long"), "sizes"))
    found = [r["n"] for r in stage(spark, spark.range(0, 2500, 1, 1), "").collect()]
    assert sum(found) == 2500 and max(found) <= corpus_pipeline.BATCH_ROWS
    assert spark.conf.get(setting) == before
    assert all(hasattr(f, "__wrapped__") for name, f in corpus_pipeline.STAGES if name != "line dedup")


def test_judging_texts_writes_no_copy_of_the_documents(spark, tmp_path):
    # Made-up words that hardly compress.
    words = [f"{zlib.crc32(str(k).encode()):x}" for k in range(200_000)]
    texts = [" ".join(words[k : k + 500]) for k in range(0, len(words), 500)]
    spark.createDataFrame([(k, t) for k, t in enumerate([*texts, None, "", "too short"])], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("b", " ".join(words[:100]))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    size = lambda top: sum(p.stat().st_size for p in Path(top).rglob("*.parquet") if p.is_file())
    shared, docs = shared_folder(spark).removeprefix("file:"), spark.read.parquet(str(tmp_path / "documents.parquet"))
    before = size(shared)
    assert {r["doc_id"] for r in corpus_pipeline.keep_good_text(spark, docs, "").collect()} == set(range(len(texts)))
    assert {r["doc_id"] for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()} == set(range(1, len(texts) + 3))
    assert size(shared) - before < size(tmp_path / "documents.parquet") / 10

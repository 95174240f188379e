"""Jobs over the text tables of a folder: documents, benchmark, conversations, and embeddings.

Each takes a session and the folder, applies one operator to whole tables and reduces its result to
numbers and digests per row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerank.llm import (
    byte_pairs,
    chat_format,
    decontamination,
    language,
    licenses,
    near_copies,
    packing,
    personal_data,
    phrases,
    quality,
    site_lines,
    token_counts,
    whitening,
)
from dinerank.sources.tables import table_path

WORD_MODEL = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Ends a document.
END_ID = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _model(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read once here and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def word_model(folder: str | None = None) -> str:
    """The tokenizer that documents are packed with."""
    return _model(WORD_MODEL, folder).decode()


def _listed(values: Column) -> Column:
    return F.array_join(values, ",")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.judge(_table(spark, folder, "documents")).drop("rejected_by")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and licenses named in every document; the score is what its best detection proves."""
    found = licenses.detect_licenses(_table(spark, folder, "documents"))
    base, labels = F.transform("places", lambda p: p["label"]), F.transform("detections", lambda d: d["label"])
    at = F.transform("places", lambda p: p["at"].cast("long"))
    proofs = F.concat(F.transform("detections", lambda d: d["proof"].cast("double")), F.transform("places", lambda _: F.lit(0.5).cast("double")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        _listed(F.array_sort(F.array_distinct(base))).alias("base_labels"),
        _listed(F.array_sort(F.array_distinct(F.concat(base, labels)))).alias("labels"),
        F.coalesce(F.array_max(proofs), F.lit(0.0)).alias("score"),
    )


def count_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _model(PIECE_MODEL, tokenizers))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def _spans(spans: Column) -> Column:
    """kind:begin:end of spans, exact kinds in their order, then others, each by place."""
    order = lambda s: F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, personal_data.KINDS)), s["kind"]), F.lit(0)), F.lit(9))
    placed = F.array_sort(F.transform(spans, lambda s: F.struct(order(s).alias("order"), F.when(order(s) == 9, s["kind"]).alias("other"), s["begin"], s["end"], s["kind"])))
    return _listed(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the exact kinds and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    counts = [_count(F.col("base"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_spans(F.col("base")), 256).alias("base_sha256"), _spans(F.concat("base", "added")).alias("spans"))


def drop_site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that a large share of their source repeats."""
    return site_lines.drop_boilerplate(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages, and the items found."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(_listed(F.array_sort("items")), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = language.identify(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formatted conversations, read back: turns, text under the loss mask and length."""
    chats = chat_format.format_chats(turns).select("conv_id", "valid", "segments", chat_format.formatted(F.col("segments")).alias("text"))
    read = chats.select("*", chat_format.read_back(F.col("text")).alias("turns"), chat_format.learned_text(F.col("segments")).alias("learned"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
    )


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token pieces, each with its place in a training sequence."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), word_model(tokenizers), END_ID)
    return packing.pack(pieces).withColumnRenamed("id", "doc_id")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings, whitened."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language in the documents."""
    return phrases.collocations(_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the text that they decode to."""
    model = word_model(tokenizers)
    encoded = byte_pairs.encode(_table(spark, folder, "documents"), model)
    numbers = F.array_join(F.col("ids").cast("array<string>"), " ")
    text = byte_pairs.decode(F.col("ids"), model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"), F.sha2(text, 256).alias("decoded_sha256"))

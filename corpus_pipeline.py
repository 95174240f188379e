"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept and is written before the next one
reads it, so a failed run loses one stage at most. All but the last return documents with their own
columns; the last returns token sequences. Rows are judged one by one, also those without an id or
with the id of another. Stages pass empty tables on.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerank.llm import decontamination, jobs, near_copies, packing, quality, site_lines
from dinerank.llm.key_filter import without
from dinerank.llm.stored import stored
from dinerank.session import new_run_folder
from dinerank.sources.tables import table_path

#: Whole texts that a Python task gets at once.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """A stage whose Python tasks get few texts at once.

    Spark and the worker process each hold a whole batch, and neither gives all of that memory back
    to the stages that follow. The session's own setting holds again afterwards.
    """

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        own = spark.conf.get(_BATCH_SETTING)
        spark.conf.set(_BATCH_SETTING, str(min(int(own), BATCH_ROWS) if int(own) > 0 else BATCH_ROWS))
        try:
            return stage(spark, docs, folder)
        finally:
            spark.conf.set(_BATCH_SETTING, own)

    return run


def _new_column(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column that names each row, and that column's name.

    Ids can be missing or repeated, so decisions are applied by this key. It is written once: worked
    out again, it could differ.
    """
    key = _new_column(docs, "row_key")
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed"), key


def _keyed_by_text(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a digest of their text, and that column's name; NULL counts as empty.

    This key is enough for decisions that depend on the text alone. It can be worked out again, so no
    copy of the documents is written for it.
    """
    key = _new_column(docs, "text_key")
    return docs.withColumn(key, F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)), key


def _without(docs: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """Documents whose key is not among the rejected ones."""
    return without(docs, stored(rejected.select(key).distinct(), "rejected"), key).drop(key)


@in_small_batches
def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects; NULL and empty texts are among them."""
    rows, key = _keyed_by_text(docs)
    return _without(rows, key, quality.judge(rows, key=key).filter("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents."""
    cleaned = site_lines.drop_boilerplate(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


@in_small_batches
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, and of repeated rows, keep the first row. Texts without words are no copies."""
    rows, key = _keyed(docs)
    return _without(rows, key, near_copies.near_copies(rows, key).filter(F.col("component_id") != F.col(key)))


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages to a twentieth or more."""
    rows, key = _keyed_by_text(docs)
    found = decontamination.find_passages(rows, spark.read.parquet(table_path(folder, "benchmark")), key)
    return _without(rows, key, found.filter(decontamination.contaminated(F.col("n_words"), F.col("n_hit"))))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their ids, each placed in a training sequence."""
    pieces = packing.token_pieces(docs, jobs.word_model(), jobs.END_ID, keep_ids=True)
    return packing.pack(pieces).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs, root = spark.read.parquet(table_path(folder, "documents")), new_run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(root, f"stage-{k}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

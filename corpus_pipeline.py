"""Preparing a training corpus: toxic documents, exact copies, near copies and
documents with benchmark passages go; what is left is split into subword pieces.

``STAGES`` lists the steps. Each takes the session, the documents that the step
before kept, and the folder of tables that holds ``labels`` and ``benchmark``.
All steps but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payline.llm import decontamination, exact_dedup, near_dedup, pieces, toxicity
from payline.sources.tables import table_path
from payline.sources.workspace import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones finds toxic."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.drop_near_copies(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that quote ten words of a test item.

    Text around a quoted item tends to discuss it, so the whole document goes.
    """
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return decontamination.without_leaks(docs, items, window=10)


def split_into_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the subword pieces of each text, and the text they decode to."""
    return pieces.with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("subword pieces", split_into_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    out = run_folder(spark, "corpus", folder)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs

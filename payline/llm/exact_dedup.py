"""Exact deduplication by a tree of merges over sorted digest runs.

Every document is reduced to a SHA-256 digest with a second hash and the length,
which verify it. Documents start in many small runs. Each level joins ``FAN_IN``
neighbouring runs: tasks exchange the slices of their runs, read them in digest
order and keep one entry per digest, with the winning id and the number of
copies. After the last level one run is left, still spread over all tasks by
digest. A digest that a third of all documents share is one row per task from
the first level on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_IN = 16
_IDENTITY = ["digest", "second_hash", "n_bytes"]


def _digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(key).alias("id"), F.unhex(F.sha2(body, 256)).alias("digest"),
        F.xxhash64(body).alias("second_hash"), F.octet_length(body).alias("n_bytes"))


def _merge(runs: DataFrame, best, copies: Column) -> DataFrame:
    """Join the runs that now share a number, entry by entry in digest order.

    The winner is kept as a struct, which Spark aggregates by merging sorted
    input, so a task holds one entry at a time.
    """
    return (runs.repartition("run", *_IDENTITY)
            .sortWithinPartitions("run", *_IDENTITY)
            .groupBy("run", *_IDENTITY).agg(best("winner").alias("winner"), F.sum(copies).alias("copies")))


def merged_digests(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   keep: str = "smallest") -> DataFrame:
    """One row per distinct text: its digests, ``keep_id`` and ``group_size``."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    best = F.min if keep == "smallest" else F.max
    runs = max(FAN_IN, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    level = (_digests(docs, key, text)
             .groupBy(F.pmod(F.xxhash64("id"), F.lit(runs)).alias("run"), *_IDENTITY)
             .agg(best("id").alias("id"), F.count(F.lit(1)).alias("copies"))
             .withColumn("winner", F.struct("id")))
    while runs > 1:
        runs = -(-runs // FAN_IN)
        level = _merge(level.withColumn("run", F.floor(F.col("run") / FAN_IN)), best, F.col("copies"))
    return level.select(*_IDENTITY, F.col("winner.id").alias("keep_id"), F.col("copies").alias("group_size"))


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 keep: str = "smallest") -> DataFrame:
    """The group of every document: ``key``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.

    Null text counts as empty, and empty texts are copies of each other. Rows
    that repeat an id share its outcome. A null id is the smallest of all. No
    rows give no rows.
    """
    merged = merged_digests(docs, key, text, keep)
    return (_digests(docs, key, text).join(merged, _IDENTITY)
            .select(F.col("id").alias(key), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept. Of rows
    that repeat both id and text, any one stays."""
    winners = merged_digests(docs, key, text, keep).select("keep_id", F.col("digest").alias("kept_digest"))
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    rows = docs.select(F.col(key).alias("id"), digest.alias("digest"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    return (rows.join(winners, F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("kept_digest")), "left_semi")
            .groupBy("id", "digest").agg(F.first("row").alias("row")).select("row.*"))

"""The trie of conversation prefixes: which conversations begin alike, how far, and
what is saved if a shared beginning is stored or computed once.

Conversations are first grouped by whole blocks of BLOCK turns. Where all that go on
from a block boundary share the next block, its turns have the same members, and one
row of the group gives them all. Only in blocks where siblings differ are members
counted turn by turn, once per distinct block.

A node is named by the smallest conversation that passes through it and its depth.
The nodes named by one conversation form a path, which starts below a node of
another path. Sums over subtrees are made along paths and, between paths, by
doubling: each round adds what lies twice as far below as the round before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payline.sources.workspace import run_folder

#: Turns in a block.
BLOCK = 4
_KEY = ["depth", "key1", "key2"]


def _turn_keys(turns: DataFrame) -> DataFrame:
    """Per turn its depth, the 128-bit key of the prefix that it ends, and the prefix before it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").alias("conv"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"))
    in_order = Window.partitionBy("conv").orderBy("turn", "digest")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = said.withColumn("depth", F.row_number().over(in_order).cast("long"))
    own = placed.select("*", *[F.xxhash64(F.lit(i), "depth", "digest").alias(f"own{i}") for i in (1, 2)])
    keyed = own.select("*", *[F.bit_xor(f"own{i}").over(so_far).alias(f"key{i}") for i in (1, 2)],
                       F.lead("depth").over(in_order).isNull().alias("last"))
    return keyed.select("conv", "depth", "bytes", "last", "key1", "key2",
                        *[F.col(f"key{i}").bitwiseXOR(F.col(f"own{i}")).alias(f"from{i}") for i in (1, 2)])


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: its turns and the keys at both boundaries."""
    block = F.expr(f"(depth - 1) div {BLOCK}").alias("block")
    turn = F.struct("depth", "key1", "key2", "from1", "from2", "bytes")
    rows = _turn_keys(turns).groupBy("conv", block).agg(F.sort_array(F.collect_list(turn)).alias("turns"),
                                                        F.bool_or("last").alias("last"))
    first, end = F.element_at("turns", 1), F.element_at("turns", -1)
    return rows.select("*", *[first[f"from{i}"].alias(f"before{i}") for i in (1, 2)],
                       *[end[c].alias(f"end_{c}") for c in _KEY])


def _nodes(blocks: DataFrame) -> DataFrame:
    """All nodes below the root: key, key of the parent, members, smallest member, bytes of the last text."""
    ends = [f"end_{c}" for c in _KEY]
    groups = blocks.groupBy("block", "before1", "before2", *ends).agg(F.count(F.lit(1)).alias("n"), F.min("conv").alias("conv"))
    alone = (groups.groupBy("block", "before1", "before2").agg(F.count(F.lit(1)).alias("siblings"), F.min("conv").alias("conv"))
             .where("siblings = 1").select("conv", "block", F.lit(True).alias("alone")))
    # The smallest member stands for its group, so these joins have unique keys.
    turns = (blocks.select("conv", "block", "turns").join(groups.select("conv", "block", "n"), ["conv", "block"])
             .join(alone, ["conv", "block"], "left").select("alone", "n", "conv", F.inline("turns")))
    columns = [*_KEY, "from1", "from2", "n", "conv", "bytes"]
    refined = turns.where("alone is null").groupBy(*_KEY).agg(
        F.min("from1").alias("from1"), F.min("from2").alias("from2"), F.sum("n").alias("n"), F.min("conv").alias("conv"),
        F.min("bytes").alias("bytes"))
    return turns.where("alone").select(*columns).union(refined.select(*columns))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node.

    Ids are joined to pieces in parallel; then the pieces of a node run through one
    digest in order, so no task ever holds them all.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key1, key2, depth, conv = (c.to_numpy() for c in batch.select(["key1", "key2", "depth", "conv"]).columns)
            new = np.flatnonzero((np.diff(key1) != 0) | (np.diff(key2) != 0) | (np.diff(depth) != 0)) + 1
            starts = np.concatenate([[0], new])[:len(conv)].astype(int)
            joined = [",".join(map(str, part)) for part in np.split(conv, new)] if len(conv) else []
            yield pa.RecordBatch.from_pydict({"depth": depth[starts], "key1": key1[starts], "key2": key2[starts],
                                              "first": conv[starts], "ids": pa.array(joined, pa.string())})

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*(batch.column(c).to_pylist() for c in (*_KEY, "ids"))):
                if at == key:
                    digest.update(b",")
                else:
                    if key:
                        done.append((*key, digest.hexdigest()))
                    key, digest = at, hashlib.sha256()
                digest.update(ids.encode())
            yield _key_rows(done)
        yield _key_rows([(*key, digest.hexdigest())] if key else [])

    ordered = ends.repartitionByRange("key1", "key2", "depth", "conv").sortWithinPartitions("key1", "key2", "depth", "conv")
    parts = ordered.mapInArrow(pieces, "depth long, key1 long, key2 long, first long, ids string")
    return (parts.repartition(*_KEY).sortWithinPartitions(*_KEY, "first")
            .mapInArrow(digests, "depth long, key1 long, key2 long, ends_sha256 string"))


def _key_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])],
                                      [*_KEY, "ends_sha256"])


def _path_totals(paths: DataFrame, root: int, out: str) -> DataFrame:
    """``leaves`` and ``saved`` of each path with all paths below it.

    ``up`` is the path that lies 1, 2, 4, ... paths above. Each round is stored.
    """
    spark, number = paths.sparkSession, 0
    state = paths.withColumn("up", F.col("parent"))
    while True:
        state.write.parquet(f"{out}/totals/{number}")
        state = spark.read.schema(state.schema).parquet(f"{out}/totals/{number}")
        if state.where("up is not null").isEmpty():
            return state.drop("up")
        below = state.where("up is not null").groupBy(F.col("up").alias("conv")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        # Nothing lies above the root's path, which most others start from.
        next_up = state.where("up is not null").select(F.col("conv").alias("up"), F.col("up").alias("higher"))
        near = state.withColumn("up", F.when(F.col("up") != root, F.col("up")))
        state = near.join(below, "conv", "left").join(next_up, "up", "left").select(
            "conv", "parent", "top", (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"), F.col("higher").alias("up"))
        number += 1


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one (the root) included.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; other columns are
    ignored. ``conversations`` may list further ``conv_id``s that have no turns. Turns are
    ordered by ``turn``, null first; of equal ones the order is fixed by their content.
    Null roles and texts count as empty ones, repeated turns count each time, and turns
    without a ``conv_id`` are left out. Without conversations there are no rows. Texts
    are only digested, so their length doesn't matter.

    Returns ``conv_id`` (smallest member) and ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, and over the subtree ``n_leaves`` and ``saved_tokens`` (bytes of
    texts that need not be repeated), and ``ends_sha256`` of the members that end here.
    """
    spark, out = turns.sparkSession, run_folder(turns.sparkSession, "prefix_trie")
    _blocks(turns).write.parquet(f"{out}/blocks")
    blocks = spark.read.parquet(f"{out}/blocks")
    ends = blocks.where("last").select("conv", *[F.col(f"end_{c}").alias(c) for c in _KEY])
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").alias("conv")).distinct()
        ends = ends.unionByName(silent.join(ends, "conv", "left_anti").select("conv", *[F.lit(0).cast("long").alias(c) for c in _KEY]))
        ends.write.parquet(f"{out}/ends")
        ends = spark.read.parquet(f"{out}/ends")
    n, root = ends.agg(F.count("conv"), F.min("conv")).first()
    top = spark.createDataFrame([(0, 0, 0, 0, 0, n, root, 0)] if n else [],
                                "depth long, key1 long, key2 long, from1 long, from2 long, n long, conv long, bytes long")
    _nodes(blocks).union(top).write.parquet(f"{out}/nodes")
    nodes = spark.read.parquet(f"{out}/nodes").withColumn("saving", (F.col("n") - 1) * F.col("bytes"))

    # Paths, each with the path and depth that it starts from.
    paths = nodes.groupBy("conv").agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.min_by("from1", "depth").alias("key1"),
                                      F.min_by("from2", "depth").alias("key2"), F.sum("saving").alias("saved"))
    above = nodes.select((F.col("depth") + 1).alias("top"), "key1", "key2", F.col("conv").alias("parent")).where("top > 1")
    deep = paths.where("top > 1").join(above, ["top", "key1", "key2"])
    linked = deep.unionByName(paths.where("top <= 1").withColumn("parent", F.when(F.col("top") == 1, F.lit(root).cast("long"))))
    linked.write.parquet(f"{out}/paths")
    linked = spark.read.parquet(f"{out}/paths")
    branched = linked.where("parent is not null").select(F.col("parent").alias("conv"), (F.col("top") - 1).alias("bottom")).distinct()
    single = linked.join(branched.withColumn("goes_on", F.lit(1)), ["conv", "bottom"], "left").select(
        "conv", "parent", "top", F.col("goes_on").isNull().cast("long").alias("leaves"), "saved")
    totals = _path_totals(single, root, out)

    branches = totals.where("parent is not null").groupBy(F.col("parent").alias("conv"), (F.col("top") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("branches"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    upward = Window.partitionBy("conv").orderBy(F.desc("depth"))
    below = upward.rowsBetween(Window.unboundedPreceding, 0)
    joined = nodes.join(branches, ["conv", "depth"], "left").join(totals.select("conv", "parent", "top"), "conv")
    children = F.coalesce("branches", F.lit(0)) + F.lag("depth").over(upward).isNotNull().cast("long")
    counted = joined.withColumn("n_children", children).select(
        F.col("conv").alias("conv_id"), *_KEY, F.when(F.col("depth") == F.col("top"), F.col("parent")).otherwise(F.col("conv")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), "n_children",
        F.sum(F.coalesce("leaves", F.lit(0)) + (F.col("n_children") == 0).cast("long")).over(below).alias("n_leaves"),
        F.sum(F.coalesce("saved", F.lit(0)) + F.col("saving")).over(below).alias("saved_tokens"))
    return counted.join(_end_digests(ends), _KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

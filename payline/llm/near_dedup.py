"""Near-duplicate detection with circulant MinHash and exact verification.

Signatures. A document is its set of word shingles. One permutation scatters the
shingles over a ring; a second one is shifted by one place for each signature
coordinate. All coordinates of a shingle thus lie side by side in one table, and
a signature is the minimum over slices of it.

Candidates. Signatures are cut into bands, and documents that agree in a band are
candidates. Documents with equal sets count once from here on. Candidates that
hang together through any bands form a cluster.

Verification. Small clusters are packed together; a large one is cut into blocks
of documents of similar set size, and blocks too different in size to hold a link
are not compared. A task gets one pack, or two blocks, and counts exactly how
many shingles its documents share. It returns links that join them, not all
pairs. Connected components then give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.components import connected_components
from payline.llm.textbytes import NON_SPACE, mix, piece_hash, prefix_hash, text_slices, word_bounds
from payline.sources.workspace import run_folder

RING = 1 << 20
#: Coordinates of a signature, and the share of links that its bands may miss.
SIZE, MISSED = 192, 1e-4
#: Documents and shingles that a block holds about; a task compares two blocks.
BLOCK_DOCS, BLOCK_SHINGLES = 2_000, 1_500_000


def rows_per_band(percent: int) -> int:
    """How many coordinates a band has: as many as find all but ``MISSED`` of the links
    at this similarity. More rows bring fewer false candidates."""
    agree = percent / 100
    return max((r for r in (1, 2, 3, 4, 6, 8, 12, 16) if (1 - agree ** r) ** (SIZE // r) <= MISSED), default=1)


def _rings() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and the slices of the shifted one."""
    draw = np.random.default_rng(20)
    first, second = (draw.permutation(RING).astype(np.uint32) for _ in range(2))
    return first, np.lib.stride_tricks.sliding_window_view(np.concatenate([second, second[:SIZE]]), SIZE)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes per row; a shorter text is one shingle."""
    begin, end, rows = word_bounds(data, offsets, NON_SPACE)
    tokens = piece_hash(prefix_hash(data, lower=True), begin, end)
    for first, last in zip(rows[:-1], rows[1:]):
        own = tokens[first:last]
        n = max(min(len(own), 1), len(own) - words + 1)
        total = np.zeros(n, np.uint64)
        for k in range(min(words, len(own))):
            total = mix(total + own[k:k + n] + np.uint64(k + 1))
        yield np.unique(total)


def _signatures(source: DataFrame, words: int, percent: int) -> DataFrame:
    """``id``, ``n`` shingles, ``set_key`` (two sums that identify the set), ``bands``."""
    kind, in_band = source.schema["id"].dataType.simpleString(), rows_per_band(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, slices = _rings()
        salts = mix(np.arange(1, SIZE // in_band + 1, dtype=np.uint64))
        for batch in batches:
            sizes, keys, bands = [], [], []
            for _, data, offsets in text_slices(batch.column("body")):
                for shingles in shingle_sets(data, offsets, words):
                    sizes.append(len(shingles))
                    keys.append(f"{int(shingles.sum()):x}-{int(mix(shingles).sum()):x}-{len(shingles)}" if len(shingles) else None)
                    if not len(shingles):
                        bands.append([])
                        continue
                    places = first[(shingles & np.uint64(RING - 1)).astype(np.int64)]
                    signature = np.min([slices[places[k:k + 4096]].min(0) for k in range(0, len(places), 4096)], 0)
                    total = salts
                    for column in signature.reshape(-1, in_band).T.astype(np.uint64):
                        total = mix(total + column)
                    bands.append(total.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.string()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "n", "set_key", "bands"])

    return source.mapInArrow(sign, f"id {kind}, n long, set_key string, bands array<long>")


def candidate_links(banded: DataFrame) -> DataFrame:
    """Links ``a`` and ``b`` that join all ids with a ``band`` in common, directly or through others.

    The smallest id of a band is its centre. An id links only to the smallest of its
    centres, and so do its other centres. In a large group most ids have the same
    centres, so it gives about one link per id, not one per id and band.
    """
    centres = (banded.groupBy("band").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("members"))
               .where(F.col("members") > 1).select("band", "centre"))
    return (banded.join(centres, "band").groupBy("id").agg(F.min("centre").alias("b"), F.collect_set("centre").alias("centres"))
            .select(F.explode(F.array_union(F.array("id"), "centres")).alias("a"), "b")
            .where(F.col("a") != F.col("b")).distinct())


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (by position) that join all sets with ``100 * shared >= percent * union``,
    directly or through others; no more links than sets."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    everything = np.concatenate([sets[k] for k in order])
    owner = np.repeat(np.arange(len(order)), sizes)
    _, code = np.unique(everything, return_inverse=True)
    by_code = np.argsort(code, kind="stable")
    holders, start = owner[by_code], np.searchsorted(code[by_code], np.arange(code.max() + 2))
    root = np.arange(len(order))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    a, b = [], []
    offset = np.concatenate([[0], np.cumsum(sizes)])
    for x in range(1, len(order)):
        mine = code[offset[x]:offset[x + 1]]
        begin, count = start[mine], start[mine + 1] - start[mine]
        reach = np.repeat(begin - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        shared = np.bincount(holders[reach], minlength=x)[:x]
        # shared / union >= percent / 100, with union = both sizes less shared
        near = np.flatnonzero((100 + percent) * shared >= percent * (sizes[:x] + sizes[x]))
        for y in near:
            p, q = top(int(y)), top(x)
            if p != q:
                root[max(p, q)] = min(p, q)
                a.append(order[y])
                b.append(order[x])
    return np.array(a, int), np.array(b, int)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """The group of every document: ``key``, ``n_shingles``, ``component_id`` (the
    smallest id that links reach) and ``kept`` (whether that is its own).

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` per cent or more. Words are lower-cased runs
    between ASCII white space. A text with fewer words is one shingle. A text
    without words, null included, is linked with nothing. ``docs`` needs unique
    ids that are not null.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("body"))
    folder = run_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(_signatures(source, words, percent), "signatures")
    sets = signed.where(F.col("n") > 0).groupBy("set_key").agg(F.min("id").alias("id"))
    banded = signed.join(sets.select("id"), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    touching = stored(candidate_links(banded), "candidates")
    clusters = connected_components(touching, f"{folder}/clusters").join(signed.select("id", "n"), "id")
    tasks = stored(_tasks(clusters, percent), "tasks")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        own = [s for _, data, offsets in text_slices(pa.array(rows["body"], pa.string()))
               for s in shingle_sets(data, offsets, words)]
        a, b = linked(rows["id"].to_numpy(), own, percent)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    kind = docs.schema[key].dataType.simpleString()
    links = stored(source.join(tasks, "id").groupBy("task").applyInPandas(compare, f"a {kind}, b {kind}"), "links")
    groups = connected_components(links, f"{folder}/groups")
    of_set = sets.join(groups.withColumnRenamed("component", "found"), "id", "left").select(
        "set_key", F.coalesce("found", "id").alias("component"))
    # Documents without words have no set and stay out of the join.
    grouped = (signed.where(F.col("n") > 0).join(of_set, "set_key").select("id", "n", "component")
               .unionByName(signed.where(F.col("n") == 0).select("id", "n", F.col("id").alias("component"))))
    return grouped.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
                          (F.col("id") == F.col("component")).alias("kept"))


def _tasks(clusters: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``task``: which documents are compared together.

    A cluster within the limits of a block goes to a pack with others. A larger
    one is cut by set size, and each pair of its blocks that can hold a link is a
    task; a document is then in as many tasks as its block has partners.
    """
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = sizes.withColumn("blocks", blocks)
    total = sizes.agg(F.coalesce(F.sum(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("shingles") / BLOCK_SHINGLES)), F.lit(0))).first()[0]
    packs = max(int(clusters.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * int(total) + 1)
    small = (clusters.join(sizes.where("blocks = 1"), "component")
             .select("id", F.concat(F.lit("pack-"), F.pmod(F.xxhash64("component"), F.lit(packs))).alias("task")))
    large = sizes.where("blocks > 1")
    # Cuts at quantiles of the set size keep the blocks even without sorting a cluster.
    cuts = (clusters.join(large, "component").groupBy("component", "blocks")
            .agg(F.percentile_approx("n", F.array([F.lit(k / 64) for k in range(1, 64)]), F.lit(1000)).alias("cuts")))
    placed = (clusters.join(cuts, "component")
              .withColumn("slice", F.size(F.filter("cuts", lambda c: c < F.col("n"))))
              .withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(F.col("blocks") / 16).cast("int")))
              .withColumn("block", F.floor(F.col("slice") * F.least("blocks", F.lit(16)) / 64) * 100_000 + F.col("part")))
    ranges = placed.groupBy("component", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    other = ranges.select("component", F.col("block").alias("with"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    pairs = (ranges.join(other, "component").where(
        (100 * F.col("high") >= percent * F.col("low2")) & (100 * F.col("high2") >= percent * F.col("low")))
        .select("component", "block", F.concat_ws("-", "component", F.least("block", "with"), F.greatest("block", "with")).alias("task")))
    return small.unionByName(placed.join(pairs, ["component", "block"]).select("id", "task"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` with the smallest id of each near-duplicate group, all columns kept."""
    copies = near_duplicate_groups(docs, key, text, words, percent).where(~F.col("kept")).select(F.col(key).alias("copy_id"))
    return docs.join(copies, docs[key] == copies["copy_id"], "left_anti")

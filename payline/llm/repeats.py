"""Removing long byte strings that occur more than once in a corpus.

Meeting points. Of all byte strings of ``ANCHOR`` bytes in a document, those with
the smallest hash in some stretch of ``MIN_LENGTH`` bytes are anchors. Two equal
strings of ``MIN_LENGTH`` bytes hold the same anchors at the same places, so only
texts around equal anchors need comparing. Where these texts are equal as a whole,
every string around the anchor is repeated.

Comparison. The other texts are written with the anchor as one symbol, and a task
joins those of its anchors to one text. From its Burrows-Wheeler transform, each
step puts one more symbol before all strings found so far. That yields the
intervals of suffixes with equal beginnings, shortest first, and stops at the
length that stands for ``MIN_LENGTH`` bytes: suffixes still in one interval begin
with a repeated string. An anchor with more texts than one comparison takes would
not fit in a task. There, the strings around it are hashed and counted by all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payline.llm.textbytes import mix, piece_hash, prefix_hash, text_slices
from payline.sources.workspace import run_folder

MIN_LENGTH, ANCHOR = 200, 140
SIDE = MIN_LENGTH - ANCHOR
#: Texts around anchors that one comparison takes on average, and most of one anchor.
PACK = 10_000
_LAST = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, width: int, best: np.ufunc, fill: np.uint64) -> np.ndarray:
    """``best`` of every run of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, fill)
    padded[:len(values)] = values
    table = padded.reshape(-1, width)
    ahead = best.accumulate(table, axis=1).ravel()
    back = best.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:len(values) - width + 1], ahead[width - 1:len(values)])


def _anchors(docs: DataFrame) -> DataFrame:
    """``id``, ``place`` of the anchor, its hash, and a hash of the text around it."""
    kind = docs.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("body")):
                sums = prefix_hash(data)
                places = np.arange(max(len(data) - ANCHOR + 1, 0))
                hashes = piece_hash(sums, places, places + ANCHOR)
                rows, found = [], []
                for row in np.flatnonzero(np.diff(offsets) >= MIN_LENGTH):
                    own = hashes[offsets[row]:offsets[row + 1] - ANCHOR + 1]
                    least = np.zeros(len(own) + SIDE, np.uint64)
                    least[SIDE:len(own)] = _sliding(own, SIDE + 1, np.minimum, _LAST)
                    found.append(np.flatnonzero(_sliding(least, SIDE + 1, np.maximum, np.uint64(0)) == own) + offsets[row])
                    rows.append(np.full(len(found[-1]), row))
                if not rows:
                    continue
                row, place = np.concatenate(rows), np.concatenate(found)
                begin = np.maximum(place - SIDE, offsets[row])
                around = piece_hash(sums, begin, np.minimum(place + MIN_LENGTH, offsets[row + 1]))
                around ^= mix((place - begin).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(first + row)), pa.array((place - offsets[row]).astype(np.int32)),
                     pa.array(hashes[place].view(np.int64)), pa.array((around >> np.uint64(8)).view(np.int64))],
                    ["id", "place", "anchor", "around"])

    return docs.mapInArrow(find, f"id {kind}, place int, anchor long, around long")


def _texts_around(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes on both sides of the wanted anchors."""
    kind = docs.schema["id"].dataType.simpleString()
    by_doc = wanted.groupBy("id").agg(F.collect_list(F.struct("place", "anchor", "alone", "crowded")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, anchors, alone, crowded, left, right = [], [], [], [], [], [], []
            for i, body, asked in zip(batch.column("id"), batch.column("body"), batch.column("wanted")):
                data = (body.as_py() or "").encode()
                for w in asked.as_py():
                    at = w["place"]
                    ids.append(i.as_py())
                    places.append(at)
                    anchors.append(w["anchor"])
                    alone.append(w["alone"])
                    crowded.append(w["crowded"])
                    left.append(data[max(at - SIDE, 0):at])
                    right.append(data[at + ANCHOR:at + MIN_LENGTH])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.field("id").type), pa.array(places, pa.int32()), pa.array(anchors, pa.int64()),
                 pa.array(alone, pa.bool_()), pa.array(crowded, pa.bool_()), pa.array(left, pa.binary()),
                 pa.array(right, pa.binary())], ["id", "place", "anchor", "alone", "crowded", "before", "after"])

    return docs.join(by_doc, "id").mapInArrow(
        cut, f"id {kind}, place int, anchor long, alone boolean, crowded boolean, before binary, after binary")


def _strings_around(texts: DataFrame) -> DataFrame:
    """Every string of ``MIN_LENGTH`` bytes around each anchor: ``id``, ``start``,
    ``alone`` and ``string``, a hash of it and of the anchor's place in it."""
    kind = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after = batch.column("before").to_pylist(), batch.column("after").to_pylist()
            left, size = np.array([[len(a), len(a) + len(b)] for a, b in zip(before, after)], np.int64).reshape(-1, 2).T
            # The anchor is left out of the bytes, so a string has SIDE of them.
            sums = prefix_hash(np.frombuffer(b"".join(a + b for a, b in zip(before, after)), np.uint8))
            n = np.maximum(np.minimum(left, size - SIDE) + 1, 0)
            row = np.repeat(np.arange(len(n)), n)
            shift = np.arange(len(row)) - (np.cumsum(n) - n)[row]
            begin = (np.cumsum(size) - size)[row] + shift
            anchor = batch.column("anchor").to_numpy().view(np.uint64)[row]
            strings = piece_hash(sums, begin, begin + SIDE) ^ mix(anchor + (left[row] - shift).astype(np.uint64))
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(take), pa.array(batch.column("place").to_numpy()[row] - left[row] + shift),
                 batch.column("alone").take(take), pa.array(strings.view(np.int64))], ["id", "start", "alone", "string"])

    return texts.mapInArrow(cut, f"id {kind}, start long, alone boolean, string long")


def repeated_suffixes(symbols: np.ndarray, length: int) -> np.ndarray:
    """For each place in a text, whether the ``length`` symbols from there on also
    begin elsewhere. The text must end with a symbol that occurs once."""
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    depth = 1
    while depth < length:  # suffixes sorted as deep as needed
        key = rank * np.int64(n + 1)
        key[:n - depth] += rank[depth:] + 1
        _, rank = np.unique(key, return_inverse=True)
        depth *= 2
    suffix = np.argsort(rank, kind="stable")
    before = symbols[suffix - 1]
    # Row k of the order by (symbol before, row) is the row of the suffix one longer.
    source = np.argsort(before, kind="stable")
    first = np.ones(n, bool)
    first[1:] = before[source][1:] != before[source][:-1]
    starts = np.zeros(n, bool)
    starts[0] = True
    interval = np.zeros(n, np.int32)
    for _ in range(length):
        moved = interval[source]
        new = first.copy()
        new[1:] |= moved[1:] != moved[:-1]
        if new.all():
            return np.zeros(n, bool)
        starts = new
        interval = np.cumsum(starts, dtype=np.int32)
    shared = ~starts
    shared[:-1] |= ~starts[1:]
    out = np.zeros(n, bool)
    out[suffix] = shared
    return out


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated stretches around the anchors that stand alone with their text."""
    n = len(rows)
    before, after = rows["before"].to_list(), rows["after"].to_list()
    sizes = np.array([[len(a), len(b)] for a, b in zip(before, after)])
    end = np.cumsum(sizes.sum(1) + 2)
    begin = end - sizes.sum(1) - 2
    data = np.frombuffer(b"".join(a + b"\0" + b + b"\0" for a, b in zip(before, after)), np.uint8).astype(np.int64)
    data[begin + sizes[:, 0]] = 256 + np.unique(rows["anchor"], return_inverse=True)[1]
    data[end - 1] = 256 + n + np.arange(n)
    found = repeated_suffixes(data, SIDE + 1)
    edge = np.diff(np.concatenate([[0], found.view(np.int8), [0]]))
    start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    row = np.searchsorted(end, start, "right")
    shift = rows["place"].to_numpy()[row] - sizes[row, 0] - begin[row]
    out = pd.DataFrame({"id": rows["id"].to_numpy()[row], "start": start + shift, "stop": stop - 1 + shift + MIN_LENGTH})
    return out[rows["alone"].to_numpy()[row]]


def repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with ``found``: spans (start, stop) that together cover all
    strings of ``MIN_LENGTH`` bytes that also begin elsewhere, in the same document
    or another. They are in order and may overlap or end behind the text.

    A text that is null or shorter has none. ``docs`` needs unique ids that are
    not null.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("body"))
    same = Window.partitionBy("anchor").orderBy("around")
    whole = Window.partitionBy("anchor").orderBy("around").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = (_anchors(source)
           .withColumn("last", F.lag("around").over(same)).withColumn("next", F.lead("around").over(same))
           .where(F.col("last").isNotNull() | F.col("next").isNotNull())
           .withColumn("mixed", F.first("around").over(whole) != F.last("around").over(whole))
           .withColumn("alone", ~F.coalesce(F.col("around") == F.col("last"), F.lit(False))
                       & ~F.coalesce(F.col("around") == F.col("next"), F.lit(False)))
           .withColumn("asked", F.col("mixed") & ~F.coalesce(F.col("around") == F.col("last"), F.lit(False)))
           .where(F.col("asked") | ~F.col("alone")).select("id", "place", "anchor", "alone", "asked"))
    met.write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    wanted = met.where("asked")
    crowded = wanted.groupBy("anchor").count().where(F.col("count") > PACK).select("anchor", F.lit(True).alias("crowded"))
    crowded.write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")
    # Stored, as up to three jobs read them and each would send all documents again. Crowded anchors are at most
    # one in PACK of the wanted ones; Spark decides by their size whether to broadcast them.
    _texts_around(source, wanted.join(crowded, "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
                  ).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    packs = max(int(spark.conf.get("spark.sql.shuffle.partitions")), wanted.count() // PACK)
    kind = docs.schema[key].dataType.simpleString()
    found = (texts.where(~F.col("crowded")).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(packs)).alias("pack"))
             .applyInPandas(_compared, f"id {kind}, start long, stop long"))
    if not crowded.isEmpty():
        strings = _strings_around(texts.where("crowded"))
        strings.groupBy("string").count().where(F.col("count") > 1).select("string").write.parquet(f"{folder}/strings")
        found = found.unionByName(
            strings.where("alone").join(spark.read.parquet(f"{folder}/strings"), "string", "left_semi")
            .select("id", "start", (F.col("start") + MIN_LENGTH).alias("stop")))
    alike = met.where(~F.col("alone")).select(
        "id", F.greatest(F.col("place") - SIDE, F.lit(0)).cast("long").alias("start"), (F.col("place") + MIN_LENGTH).cast("long").alias("stop"))
    by_doc = found.unionByName(alike).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("found"))
    return source.join(by_doc, "id", "left").select(F.col("id").alias(key), F.col("body").alias(text), "found")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every text once repeated strings are cut out.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``spans`` (removed runs) and
    ``kept``, the bytes left; a cut can fall inside a character.
    """
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for body, found in zip(batch.column("body"), batch.column("found")):
                data = (body.as_py() or "").encode()
                runs: list[list[int]] = []
                for x in found.as_py() or ():
                    if runs and x["start"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], min(x["stop"], len(data)))
                    else:
                        runs.append([x["start"], min(x["stop"], len(data))])
                ends = [0, *(b for _, b in runs)]
                kept.append(b"".join(data[a:b] for a, b in zip(ends, [*(a for a, _ in runs), len(data)])))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                spans.append([{"start": a, "stop": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "spans", "kept"])

    return (repeated_bytes(docs, key, text).select(F.col(key).alias("id"), F.col(text).alias("body"), "found")
            .mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary")
            .withColumnRenamed("id", key))

"""Scoring text with an n-gram model in the form of a backoff automaton.

Every sequence of up to ``ORDER`` words of the training texts is in the model;
none is left out for being rare, so the model grows with the corpus. A sequence
is a state. It has an arc for each word that followed it, with the smoothed
probability, and a failure arc, with a weight, to the sequence less its first
word.

No machine holds the whole automaton. Documents are stored in blocks of about
``BLOCK_WORDS`` words. Each block asks for the counts of its own distinct
sequences, which are added up by ranges of their hashes, and gets them back in
the order it asked. That is the part of the automaton that the block's texts can
reach. They are then read once from left to right.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.llm.textbytes import NON_SPACE, mix, piece_hash, prefix_hash, text_slices, word_bounds
from payline.sources.workspace import run_folder

ORDER = 3
PSEUDO_COUNT = 0.1
#: How many observations the shorter sequence's prediction is worth in a state.
PRIOR = 60.0
BLOCK_WORDS = 1_500_000
#: Sequences whose counts one task adds up at a time, on average.
RANGE_SEQUENCES = 3_000_000
#: Stands for the end of a text, which counts as a word.
END = np.uint64(0x1F83D9ABFB41BD6B)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LEARNT = np.uint64(1)
#: Longer sequences are told apart by 56 bits, which makes their sorted hashes a byte shorter to send.
_UPPER = np.uint64(2**64 - 2**8)


def _packed(values: np.ndarray) -> bytes:
    """Integers by byte position, compressed: the upper bytes are mostly equal."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(pa.py_buffer(planes), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes with an end after each text, row bounds), slice by slice."""
    for first, data, offsets in text_slices(column):
        begin, end, rows = word_bounds(data, offsets, NON_SPACE)
        words = piece_hash(prefix_hash(data, lower=True), begin, end)
        yield first, np.insert(words, rows[1:], END), rows + np.arange(len(rows))


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents (``id``, ``body``, ``learn``) as blocks: their ids, lengths in
    words, which to learn from, the distinct words, and the texts as numbers of these."""
    kind = docs.schema["id"].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, learn, lengths, held = [], [], [], []

        def block() -> pa.RecordBatch:
            words, number, n = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
            often = np.argsort(-n, kind="stable")
            rank = np.empty(len(words), np.int64)
            rank[often] = np.arange(len(words))
            row = [[uuid.uuid4().hex], [pa.concat_arrays(ids).to_pylist()], [pa.concat_arrays(learn).to_pylist()],
                   [np.concatenate(lengths)], [words[often].tobytes()], [_packed(rank[number])], [len(number)]]
            for part in (ids, learn, lengths, held):
                part.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(values, None if k != 1 else pa.list_(id_type)) for k, values in enumerate(row)],
                ["block", "ids", "learn", "lengths", "words", "texts", "n"])

        for batch in batches:
            id_type = batch.schema.field("id").type
            for first, tokens, rows in _tokens(batch.column("body")):
                ids.append(batch.column("id").slice(first, len(rows) - 1))
                learn.append(batch.column("learn").slice(first, len(rows) - 1))
                lengths.append(np.diff(rows))
                held.append(tokens)
                if sum(map(len, held)) >= BLOCK_WORDS:
                    yield block()
        if held:
            yield block()

    return docs.mapInArrow(gather, f"block string, ids array<{kind}>, learn array<boolean>, lengths array<long>, "
                                   "words binary, texts binary, n long")


def _texts(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a stored block and the length of each text."""
    words = np.frombuffer(block["words"], np.uint64)
    return words[_unpacked(block["texts"], block["n"]).astype(np.int64)], np.array(block["lengths"], np.int64)


def sequences(tokens: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``ORDER``: the places where a sequence that long ends
    without reaching into the text before, and its even hash."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = tokens
    for length in range(1, ORDER + 1):
        where = np.flatnonzero(place >= length - 1)
        yield where, keys[where] & (~_LEARNT if length == 1 else _UPPER)
        keys = np.concatenate([keys[:1], mix(keys[:-1] * _STEP + tokens[1:])])


def _first_of_each(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1]]))


def _asked(blocks: DataFrame, ranges: int) -> DataFrame:
    """The distinct sequences of every block, by length and range of hashes, with
    how often the block's training texts hold them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = batch.slice(k, 1).to_pylist()[0]
                tokens, lengths = _texts(block)
                learnt = np.repeat(np.array([bool(x) for x in block["learn"]], np.uint64), lengths)
                for length, (where, keys) in enumerate(sequences(tokens, lengths), 1):
                    ordered = np.sort(keys | learnt[where])
                    begin = _first_of_each(ordered & ~_LEARNT)
                    if not len(begin):
                        continue
                    counts = np.add.reduceat(ordered & _LEARNT, begin)
                    keys = ordered[begin] & ~_LEARNT
                    part = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                    cuts = [*_first_of_each(part).tolist(), len(part)]
                    rows = [(length, int(part[a]), block["block"], b - a, _packed(np.diff(keys[a:b], prepend=np.uint64(0))),
                             _packed(counts[a:b])) for a, b in zip(cuts, cuts[1:])]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["length", "part", "block", "n", "keys", "counts"])

    return blocks.mapInArrow(ask, "length long, part long, block string, n long, keys binary, counts binary")


def _add_up(asked: pa.Table) -> pa.Table:
    """Answer all blocks that ask for sequences of one length and range with the
    counts over all blocks. The first answer also carries their sum and number."""
    rows = asked.select(["n", "keys", "counts"]).to_pylist()
    keys = [np.cumsum(_unpacked(r["keys"], r["n"]), dtype=np.uint64) for r in rows]
    known = np.sort(np.concatenate(keys))
    known = known[_first_of_each(known)]
    sums = np.zeros(len(known), np.uint64)
    places = [np.searchsorted(known, k) for k in keys]
    for place, r in zip(places, rows):
        sums[place] += _unpacked(r["counts"], r["n"])
    rest = [0] * (len(rows) - 1)
    return pa.table({
        "length": asked["length"], "part": asked["part"], "block": asked["block"], "n": asked["n"],
        "counts": pa.array([_packed(sums[place]) for place in places], pa.binary()),
        "total": pa.array([int(sums.sum()), *rest], pa.int64()), "distinct": pa.array([int((sums > 0).sum()), *rest], pa.int64())})


def _by_place(where: np.ndarray, keys: np.ndarray, answers: list[dict], n: int) -> np.ndarray:
    """The answered count of the sequence that ends at each of ``n`` words, or -1."""
    counts = np.full(n, -1.0)
    if len(keys):
        order = np.argsort(keys)
        runs = np.diff(_first_of_each(keys[order]), append=len(keys))
        counts[where[order]] = np.repeat(np.concatenate([_unpacked(a["counts"], a["n"]) for a in answers]), runs)
    return counts


def log_probabilities(counts: list[np.ndarray], mass: float) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of every word, alone and after the words before it.

    ``counts`` has, for each length, how often training texts hold the sequence
    that ends at each word; -1 where that would begin before the text. A state
    seen n times keeps PRIOR / (n + PRIOR) for its failure arc. A word that never
    followed it takes that arc; the arc of one that did adds its own share.
    """
    alone = (counts[0] + PSEUDO_COUNT) / mass
    chance = alone.copy()
    for shorter, longer in zip(counts, counts[1:]):
        inside = np.flatnonzero(longer >= 0)
        state = shorter[inside - 1]
        chance[inside] = (longer[inside] + PRIOR * chance[inside]) / (state + PRIOR)
    return np.log10(alone), np.log10(chance)


def _scored(blocks: DataFrame, total: int, distinct: int) -> DataFrame:
    """One row per document of the blocks, given the ``answers`` to each."""
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    mass = total + PSEUDO_COUNT * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = batch.slice(k, 1).to_pylist()[0]
                tokens, lengths = _texts(block)
                answers = sorted(block["answers"], key=lambda a: (a["length"], a["part"]))
                counts = [_by_place(where, keys, [a for a in answers if a["length"] == length], len(tokens))
                          for length, (where, keys) in enumerate(sequences(tokens, lengths), 1)]
                starts = np.cumsum(lengths) - lengths
                alone, chained = log_probabilities(counts, mass)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids").slice(k, 1).flatten(), batch.column("learn").slice(k, 1).flatten(), pa.array(lengths),
                     pa.array(np.add.reduceat((counts[0] > 0).astype(np.int64), starts)),
                     pa.array(np.add.reduceat(alone, starts)), pa.array(np.add.reduceat(chained, starts))],
                    ["id", "learn", "n_tokens", "n_known", "base_score", "score"])

    return blocks.mapInArrow(score, f"id {kind}, learn boolean, n_tokens long, n_known long, base_score double, score double")


def score_documents(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log probability of every text by a model of those rows for which ``learn`` is true.

    Words are lower-cased runs between ASCII white space; each text ends with one
    end word. Returns ``key``, ``learnt`` (whether the row was learnt from),
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (each word on its own, with 0.1 added to all counts) and
    ``score`` (the automaton's), both log10. Null text is empty and has only its
    end. Without training texts both scores are 0. Every row gives one row, with
    repeated or null ids too; an empty table gives none. A text longer than a
    block is a block of its own.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    _blocks(docs.select(F.col(key).alias("id"), F.col(text).alias("body"), F.coalesce(learn, F.lit(False)).alias("learn"))
            ).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    words = blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    (_asked(blocks, 1 + words // RANGE_SEQUENCES).groupBy("length", "part")
     .applyInArrow(_add_up, "length long, part long, block string, n long, counts binary, total long, distinct long")
     .write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    total, distinct = counts.where("length = 1").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct"))).first()
    answers = counts.groupBy("block").agg(F.collect_list(F.struct("length", "part", "n", "counts")).alias("answers"))
    return _scored(blocks.join(answers, "block"), total, distinct).select(
        F.col("id").alias(key), F.col("learn").alias("learnt"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        "base_score", "score")

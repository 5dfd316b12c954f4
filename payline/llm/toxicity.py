"""Scoring text for toxicity with boosted trees over a few dense features.

Labelled rows first give a lexicon: word beginnings, and whole words, that occur
mostly in toxic texts, each with its log odds. A text is then described by how
densely it uses the lexicon, how close those words stand to words of address
("you"), and by its capitals, punctuation and disguised words. Gradient-boosted
trees turn the features into a score, and an isotonic regression over labelled
rows that the trees have not seen turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.textbytes import ALNUM, piece_hash, prefix_hash, text_slices, word_bounds

#: Lengths in bytes of the word beginnings that the lexicon may hold.
BEGINNINGS = (3, 4, 5, 6, 8)
LEXICON_SIZE = 1000
#: Least log-likelihood ratio of a lexicon entry; well above what chance gives.
MIN_EVIDENCE = 25.0
#: Words that address the reader, in the languages of the corpus.
ADDRESS = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "tu", "te", "toi",
           "ton", "ta", "vous", "votre", "vos", "usted", "ustedes", "vosotros", "tus")
NEAR = 5
FEATURES = ("words", "lexicon_weight", "lexicon_strongest", "lexicon_words", "lexicon_density", "addressed_density",
            "address_density", "capitals", "punctuation", "exclamations", "disguised", "word_length")
_WHOLE = np.uint64(0x5851F42D4C957F2D)

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_PUNCT = np.zeros(256, bool)
_PUNCT[33:48] = _PUNCT[58:65] = _PUNCT[91:97] = _PUNCT[123:127] = True


def _entries(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words, hashes) of every beginning long words have, then of whole words."""
    for length in BEGINNINGS:
        words = np.flatnonzero(end - begin >= length)
        yield words, piece_hash(sums, begin[words], begin[words] + length)
    yield np.arange(len(begin)), piece_hash(sums, begin, end) ^ _WHOLE


def _lexicon(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and log odds of the entries that mark toxic texts.

    Counts come from all rows; only the ``LEXICON_SIZE`` strongest entries reach
    the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.array([bool(y) for y in batch.column("toxic").to_pylist()])
            for first, data, offsets in text_slices(batch.column("body")):
                begin, end, rows = word_bounds(data, offsets, ALNUM)
                row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
                sums = prefix_hash(data, lower=True)
                seen = np.concatenate([np.stack([h, row[w].astype(np.uint64)], 1) for w, h in _entries(sums, begin, end)])
                seen = seen[np.lexsort((seen[:, 1], seen[:, 0]))]
                new = np.ones(len(seen), bool)
                new[1:] = (seen[1:] != seen[:-1]).any(1)
                entry, start = np.unique(seen[new, 0], return_index=True)
                if len(entry):
                    marks = toxic[first:][seen[new, 1].astype(np.int64)].astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(entry.view(np.int64)), pa.array(np.add.reduceat(marks, start)),
                         pa.array(np.diff(np.append(start, new.sum())))], ["entry", "toxic", "docs"])

    total, toxic = rows.agg(F.count(F.lit(1)), F.sum(F.col("toxic").cast("long"))).first()
    if not toxic or toxic == total:
        return np.zeros(0, np.uint64), np.zeros(0)
    share = toxic / total
    a, n = F.col("toxic"), F.col("docs")
    evidence = 2 * (a * F.log(a / (n * share)) + F.when(n > a, (n - a) * F.log((n - a) / (n * (1 - share)))).otherwise(0))
    found = (rows.select("body", "toxic").mapInArrow(count, "entry long, toxic long, docs long")
             .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
             .where((a > n * F.greatest(F.lit(0.5), F.lit(2 * share))) & (evidence >= MIN_EVIDENCE))
             .select("entry", F.log((a + 0.5) / (n - a + 0.5)).alias("odds"), evidence.alias("evidence"))
             .orderBy(F.desc("evidence"), "entry").limit(LEXICON_SIZE).collect())
    entries = np.array([r["entry"] for r in found], np.int64).view(np.uint64)
    order = np.argsort(entries)
    return entries[order], np.array([r["odds"] for r in found], float)[order]


def _address_hashes() -> np.ndarray:
    data, ends = np.frombuffer("".join(ADDRESS).encode(), np.uint8), np.cumsum([0, *map(len, ADDRESS)])
    return np.sort(piece_hash(prefix_hash(data, lower=True), ends[:-1], ends[1:]))


def _features(data: np.ndarray, offsets: np.ndarray, entries: np.ndarray, odds: np.ndarray,
              address: np.ndarray) -> np.ndarray:
    """One line of ``FEATURES`` per row."""
    begin, end, rows = word_bounds(data, offsets, ALNUM)
    sums = prefix_hash(data, lower=True)
    weight = np.zeros(len(begin))
    whole = np.zeros(0, np.uint64)
    for words, hashes in _entries(sums, begin, end):
        whole = hashes
        if len(entries):
            place = np.minimum(np.searchsorted(entries, hashes), len(entries) - 1)
            hit = np.flatnonzero(entries[place] == hashes)
            weight[words[hit]] = np.maximum(weight[words[hit]], odds[place[hit]])

    def by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=float)])
        return total[bounds[1:]] - total[bounds[:-1]]

    addressed = np.isin(whole ^ _WHOLE, address)
    near = np.concatenate([[0], np.cumsum(addressed)])
    hits = np.flatnonzero(weight > 0)
    row = np.searchsorted(rows, hits, "right") - 1
    close = near[np.minimum(hits + NEAR + 1, rows[row + 1])] > near[np.maximum(hits - NEAR, rows[row])]
    strongest = np.zeros(len(rows) - 1)
    np.maximum.at(strongest, row, weight[hits])
    counted = np.bincount(row, minlength=len(strongest)).astype(float)
    words = np.maximum(np.diff(rows), 1)
    size = np.maximum(np.diff(offsets), 1)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    mixed = digits[end] - digits[begin]
    touching = np.zeros(len(begin), bool)  # one sign between two words, as in id*ot
    touching[1:] = (begin[1:] - end[:-1] == 1) & _PUNCT[data[np.maximum(begin[1:] - 1, 0)]]
    disguised = ((mixed > 0) & (mixed < end - begin)) | touching
    return np.stack([
        np.log1p(np.diff(rows)), by_row(weight, rows) / words, strongest, np.log1p(counted), counted / words,
        np.bincount(row[close], minlength=len(strongest)) / words, by_row(addressed, rows) / words,
        by_row(_UPPER[data], offsets) / size, by_row(_PUNCT[data], offsets) / size, by_row(data == 33, offsets) / size,
        by_row(disguised, rows) / words, by_row(end - begin, rows) / words], 1)


def _described(docs: DataFrame, entries: np.ndarray, odds: np.ndarray) -> DataFrame:
    """``docs`` (id, body and plain columns) with the body replaced by features."""
    others = [c for c in docs.columns if c != "body"]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others), "features array<double>"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address = _address_hashes()
        for batch in batches:
            lines = [_features(data, offsets, entries, odds, address) for _, data, offsets in text_slices(batch.column("body"))]
            table = np.concatenate([np.zeros((0, len(FEATURES))), *lines])
            ends = np.arange(len(table) + 1, dtype=np.int32) * len(FEATURES)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others),
                                              pa.ListArray.from_arrays(ends, table.ravel())], [*others, "features"])

    return docs.mapInArrow(describe, schema).withColumn("features", array_to_vector("features"))


@dataclass(frozen=True)
class ToxicityModel:
    """What was learnt; without trees every text gets the score ``constant``."""

    entries: np.ndarray
    odds: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_rows: int = 20_000, seed: int = 7) -> ToxicityModel:
    """Learn from labelled documents.

    At most ``max_rows`` labelled rows are used, chosen by a hash of the id. Rows
    with a null label are no examples; null text counts as empty. With labels of
    one kind only, or none, the model gives every text that label, or 0.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("id"), (F.col(label) > 0).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    # The sample's size is bounded by max_rows, so it can go to every task.
    rows = (docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
            .join(F.broadcast(chosen), "id").withColumn("set_aside", F.pmod(F.xxhash64("id"), F.lit(3)) == 0).persist())
    try:
        kinds = [r["toxic"] for r in rows.select("toxic").distinct().collect()]
        if len(kinds) < 2:
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), None, None, float(sum(kinds)))
        # Rows set aside for the calibration teach neither the lexicon nor the trees.
        entries, odds = _lexicon(rows.where(~F.col("set_aside")))
        described = _described(rows, entries, odds).persist()
        try:
            trees = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2,
                                  seed=seed).fit(described.where(~F.col("set_aside")))
            aside = described.where("set_aside")
            calibration = None
            if aside.select("toxic").distinct().count() == 2:
                calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(
                    _raw_score(trees, aside).withColumn("toxic", F.col("toxic").cast("double")))
            return ToxicityModel(entries, odds, trees, calibration)
        finally:
            described.unpersist()
    finally:
        rows.unpersist()


def _raw_score(trees: GBTClassificationModel, described: DataFrame) -> DataFrame:
    scored = trees.transform(described).withColumn("raw", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction")


def toxicity_scores(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the probability that the text is toxic.

    Null text counts as empty, which is scored like any text.
    """
    source = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    if model.trees is None:
        return source.select(F.col("id").alias(key), F.lit(model.constant).alias("score"))
    scored = _raw_score(model.trees, _described(source, model.entries, model.odds))
    score = F.col("raw")
    if model.calibration is not None:
        # The steps of the isotonic fit keep the order of the trees' scores within them.
        scored = model.calibration.transform(scored)
        score = 0.99 * F.col("prediction") + 0.01 * F.col("raw")
    return scored.select(F.col("id").alias(key), F.least(F.lit(1.0), F.greatest(F.lit(0.0), score)).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those scored at ``threshold`` or more, all columns kept.
    ``docs`` needs unique ids."""
    rejected = toxicity_scores(docs, model, key, text).where(F.col("score") >= threshold).select(F.col(key).alias("rejected"))
    return docs.join(rejected, docs[key].eqNullSafe(rejected["rejected"]), "left_anti")

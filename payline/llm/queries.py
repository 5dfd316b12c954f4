"""Ready-made corpus jobs over a folder of tables: ``documents``, ``pages``,
``benchmark`` and ``labels``. Each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.llm import (centroids, decontamination, exact_dedup, language_model, licenses, main_text, near_dedup, personal_data, pieces,
                         repeats, token_files, toxicity)
from payline.sources.tables import table_path
from payline.sources.workspace import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _share(key: str, parts: int):
    """A fixed split of documents by the checksum of their id."""
    return F.crc32(F.col(key).cast("string")) % parts


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the places of the base phrases."""
    found = licenses.license_scan(_table(spark, folder, "documents"))
    base = F.filter("detections", lambda x: x["base"])
    starts = F.transform(base, lambda x: x["begin"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), licenses.label_list(base).alias("base_labels"),
        licenses.label_list(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda x: x["confidence"])), F.lit(0.0)).alias("score"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    base = personal_data.KINDS[:4]

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(of(*base)), 256).alias("base_sha256"), personal_data.listed("spans").alias("spans"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is never learnt from."""
    docs, held_out = _table(spark, folder, "documents"), _share("doc_id", 4) == 2
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a passage of ten words of a test item."""
    found = decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", decontamination.hit_words().alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), decontamination.items_digest().alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text; the largest id of each group stays."""
    return exact_dedup.exact_groups(_table(spark, folder, "documents"), keep="largest")


def subword_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document as subword pieces, and the text that they decode to.

    ``model_path`` defaults to the piece model in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pieces.with_pieces(docs, model_path).select("doc_id", "n_pieces", "piece_ids", "decoded")


def article_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length."""
    texts = main_text.main_text(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles or more."""
    return near_dedup.near_duplicate_groups(_table(spark, folder, "documents"), words=3, percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth of the documents is never learnt from."""
    scored = language_model.score_documents(_table(spark, folder, "documents"), learn=_share("doc_id", 10) != 0)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 200 bytes that occur twice are cut."""
    cut = repeats.without_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in 16 groups, with the squared distance to their centroid summed by group and over all."""
    found, middles = centroids.cluster_vectors(_table(spark, folder, "embeddings"))
    sums = {r.cluster: int(r.total) for r in
            found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    groups = spark.createDataFrame(
        [(i, sums.get(i), sum(sums.values()), ",".join(map(str, c))) for i, c in enumerate(middles)],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(groups), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))


def stored_token_ids(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the files they were written to.

    ``tokenizer_path`` defaults to the word vocabulary in the folder that the environment
    variable TOKENIZER_DIR names. Id 2 ends each document.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = run_folder(spark, "token_files", folder)
    token_files.write_token_files(_table(spark, folder, "documents"), out, tokenizer_path, end_id=2)
    return token_files.read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

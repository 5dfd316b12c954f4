"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked node.

    ``links`` has the columns ``a`` and ``b``. Each round gives a node the
    smallest label among its neighbours and then that label's own label, so
    labels travel twice as far each time. A round is written to ``folder`` and
    read again, which keeps plans short and survives lost executors. A node with
    many links sends one row per task.
    """
    spark = links.sparkSession
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select(
        "id", F.least("id", "near").alias("component"), F.lit(True).alias("changed"))
    step = 0
    while True:
        labels.write.parquet(f"{folder}/{step}")
        labels = spark.read.parquet(f"{folder}/{step}")
        if not labels.where("changed").limit(1).count():
            return labels.select("id", "component")
        step += 1
        offered = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                   .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("offer")))
        # A label's own node passes the best offer on, so whole groups move at once.
        moved = (labels.join(offered, "id").select("id", F.col("component").alias("old"), F.least("component", "offer").alias("best")))
        roots = moved.groupBy(F.col("old").alias("root")).agg(F.min("best").alias("root_best"))
        labels = moved.join(roots, moved["old"] == roots["root"]).select(
            "id", F.least("best", "root_best").alias("component"),
            (F.least("best", "root_best") < F.col("old")).alias("changed"))

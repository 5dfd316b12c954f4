"""Grouping vectors around centroids, scanning only those whose group is in doubt.

Vectors are put on a grid of whole numbers, so distances are exact and no result
depends on how rows are dealt out. Each vector keeps a lower bound of its distance
to every centroid but its own. When the centroids move, the bound is loosened by
as much as any vector inside the group's sphere can have come closer to a moved
centroid. Plane geometry gives this: it is the whole move only if the sphere lies
straight ahead, and nothing if the centroid moves away. Where the own centroid is
nearer than the bound, no other can win; the rest is compared with all centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from payline.sources.workspace import run_folder

#: Grid coordinates end here, so that squared distances fit a long.
EDGE = 2 ** 27
#: Room for rounding: bounds are loosened by this share, angles by so many radians.
SLACK, ANGLE_SLACK = 1e-9, 1e-6


def on_grid(vectors: DataFrame, id_col: str, vector: str, dims: int, scale: int) -> DataFrame:
    """``id_col`` and the vector times ``scale``, rounded down to whole numbers.

    Vectors that are null, of another length, or hold a null, NaN or infinite
    component are left out. Coordinates end at ±2**27.
    """
    x = F.col(vector)
    usable = (F.size(x) == dims) & F.forall(
        x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    grid = F.transform(x, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(EDGE))),
                                                       F.lit(float(-EDGE)))).cast("int"))
    return vectors.where(usable).select(id_col, grid.alias("at"))


def closer_by(center: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """How much closer a point within ``radius`` of ``center`` can come to a centroid
    that moves from ``old`` to ``new``.

    For a point seen from the middle of the move at angle ``a`` to its direction, the
    gain is at most the length of the move times cos(a). The sphere spans
    asin(radius / distance) around its own angle.
    """
    move = new - old
    length = float(np.sqrt(move @ move))
    away = center - (old + new) / 2
    distance = float(np.sqrt(away @ away))
    if length == 0 or distance <= radius:
        return length
    angle = np.arccos(np.clip(away @ move / (distance * length), -1, 1)) - np.arcsin(radius / distance) - ANGLE_SLACK
    return length * max(0.0, float(np.cos(max(angle, 0.0))))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid."""
    return (points * points).sum(1)[:, None] - 2 * (points @ centroids.T) + (centroids * centroids).sum(1)


@dataclass(frozen=True)
class Round:
    """Centroids of one assignment and how far each group's bounds are loosened."""

    centroids: np.ndarray
    loosened: np.ndarray | None = None

    def assign(self, points: np.ndarray, group: np.ndarray | None = None, bound: np.ndarray | None = None):
        """Group, squared distance and bound of each point, and how many were compared
        with all centroids. Of equally near centroids the first wins."""
        if self.loosened is None:
            group, bound = np.zeros(len(points), np.int32), np.zeros(len(points))
            distance = np.zeros(len(points), np.int64)
            unsure = np.ones(len(points), bool)
        else:
            group, bound = group.copy(), np.maximum(bound * (1 - SLACK) - self.loosened[group], 0)
            distance = ((points - self.centroids[group]) ** 2).sum(1)
            unsure = np.sqrt(distance) >= bound * (1 - SLACK)
        if unsure.any():
            all_of = squared_distances(points[unsure], self.centroids)
            nearest = all_of.argmin(1)
            each = np.arange(len(nearest))
            group[unsure], distance[unsure] = nearest, all_of[each, nearest]
            all_of[each, nearest] = np.iinfo(np.int64).max
            bound[unsure] = np.sqrt(all_of.min(1))
        return group, distance, bound, int(unsure.sum())


def _assigned(state: DataFrame, step: Round, id_col: str, dims: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("at")
            points = at.flatten().to_numpy().reshape(-1, dims).astype(np.int64)
            known = () if step.loosened is None else (batch.column("cluster").to_numpy(), batch.column("bound").to_numpy())
            group, distance, bound, _ = step.assign(points, *known)
            yield pa.RecordBatch.from_arrays([batch.column(0), at, pa.array(group, pa.int32()), pa.array(distance), pa.array(bound)],
                                             [id_col, "at", "cluster", "distance", "bound"])

    schema = StructType([state.schema[id_col], StructField("at", ArrayType(IntegerType())), StructField("cluster", IntegerType()),
                         StructField("distance", LongType()), StructField("bound", DoubleType())])
    return state.mapInArrow(run, schema)


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean of each group, rounded down, and each group's radius around its old centroid.

    Every task sends one row per group it met; the driver gets one per group.
    """
    k, dims = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, far, sums = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            group = batch.column("cluster").to_numpy()
            points = batch.column("at").flatten().to_numpy().reshape(-1, dims)
            np.maximum.at(far, group, batch.column("distance").to_numpy())
            for g in np.unique(group):
                members = points[group == g]
                n[g] += len(members)
                sums[g] += members.sum(0, dtype=np.int64)
        met = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"cluster": met.astype(np.int32), "n": n[met], "far": far[met],
                                          "sums": pa.array(sums[met].tolist(), pa.list_(pa.int64()))})

    parts = state.select("cluster", "distance", "at").mapInArrow(totals, "cluster int, n long, far long, sums array<long>")
    whole = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.max("far").alias("far"),
        F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(dims)]).alias("sums"))
    means, radius = centroids.copy(), np.zeros(k)
    for row in whole.collect():
        means[row.cluster] = [int(s) // row.n for s in row.sums]
        radius[row.cluster] = np.sqrt(row.far)
    return means, radius


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each group, the most that one of its vectors can have come closer to another centroid."""
    before, after = old.astype(float), new.astype(float)
    return np.array([max((closer_by(before[a], radius[a] * (1 + SLACK), before[j], after[j]) for j in range(len(old)) if j != a),
                         default=0.0) * (1 + SLACK) for a in range(len(old))])


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, id_col: str = "vec_id", vector: str = "embedding",
                    dims: int = 64, scale: int = 64, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """Group vectors around ``k`` centroids that move ``rounds`` times.

    Returns ``id_col``, ``cluster`` and ``distance`` (squared, on the grid) for every
    usable vector (see ``on_grid``), and the final centroids. The first centroids
    are the vectors with the smallest SHA-256 of ``seed:id``. Of equally near
    centroids the lower number wins, and a group that runs empty keeps its centroid.
    With fewer than ``k`` usable vectors each starts a group, and without any the
    result is empty. Repeated rows count each time; a null id hashes as an empty one.
    Other columns are ignored. Each round stores its groups and bounds in the shared
    folder, so a lost executor costs one round's tasks at most.
    """
    spark = vectors.sparkSession
    grid = on_grid(vectors, id_col, vector, dims, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    start = grid.orderBy(digest, "at").limit(k).select("at").collect()
    if not start:
        return grid.select(id_col, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = np.array([r[0] for r in start], np.int64)
    out, step, state = run_folder(spark, "centroids"), Round(centroids), grid
    for number in range(rounds + 1):
        assigned = _assigned(state, step, id_col, dims)
        assigned.write.parquet(f"{out}/{number}")
        state = spark.read.schema(assigned.schema).parquet(f"{out}/{number}")
        if number < rounds:
            moved, radius = _moved(state, centroids)
            step, centroids = Round(moved, loosening(centroids, moved, radius)), moved
    return state.select(id_col, "cluster", "distance"), centroids.tolist()

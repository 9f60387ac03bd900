"""k-means clusters with exact integer arithmetic; a vantage-point tree finds the nearest centroid.

Every round builds a tree over the centroids and sends it to all tasks. A vector opens the
tree's nodes in the order of the least distance that each one can still hold, and ends when
no open node can hold a centroid as near as the best one found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.vectors import is_finite, matrix

DIMENSIONS, CLUSTERS, ROUNDS = 64, 16, 3
#: Vector entries are compared in steps of 1 / SCALE.
SCALE = 64
LEAF = 3
#: Vectors searched side by side.
BLOCK = 4096
#: Relative slack of the bounds, for distances rounded to doubles.
SLACK = 1e-9


@dataclass
class Node:
    """Centroids within ``near`` and ``far`` of the parent's vantage point; a leaf has no branches."""

    centroids: np.ndarray
    near: float = 0.0
    far: float = np.inf
    branches: tuple[int, int] | None = None


class VantageTree:
    """Nearest centroids, exactly; among equally near ones the smallest number wins."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.nodes = [Node(np.arange(len(centroids)))]
        for node in self.nodes:  # the list grows meanwhile
            if len(node.centroids) <= LEAF:
                continue
            apart = np.sqrt(self._squares(centroids[node.centroids[:1]], node.centroids[1:])[0])
            order = np.argsort(apart, kind="stable")
            half = len(order) // 2
            node.branches = len(self.nodes), len(self.nodes) + 1
            for part in (order[:half], order[half:]):
                self.nodes.append(Node(node.centroids[1:][part], apart[part].min(), apart[part].max()))

    def _squares(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Exact squared distances of vectors to the numbered centroids."""
        return ((vectors[:, None, :] - self.centroids[numbers]) ** 2).sum(axis=2)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid."""
        n = len(vectors)
        best, squares = np.full(n, len(self.centroids)), np.full(n, np.iinfo(np.int64).max)
        bounds = np.full((n, len(self.nodes)), np.inf)  # least distance that each open node can hold
        bounds[:, 0] = 0
        active = np.arange(n)
        while len(active):
            chosen = bounds[active].argmin(axis=1)
            least = bounds[active, chosen]
            useful = least <= np.sqrt(squares[active].astype(float)) * (1 + SLACK)  # equally near ones count
            active, chosen, least = active[useful], chosen[useful], least[useful]
            bounds[active, chosen] = np.inf
            for number in np.unique(chosen):
                node, rows = self.nodes[number], active[chosen == number]
                looked_at = node.centroids[:1] if node.branches else node.centroids
                found = self._squares(vectors[rows], looked_at)
                for centroid, square in zip(looked_at, found.T, strict=True):
                    better = (square < squares[rows]) | ((square == squares[rows]) & (centroid < best[rows]))
                    best[rows[better]], squares[rows[better]] = centroid, square[better]
                if node.branches:
                    away = np.sqrt(found[:, 0].astype(float))
                    for branch in node.branches:
                        near, far = self.nodes[branch].near, self.nodes[branch].far
                        bound = np.maximum(near - away, away - far) - SLACK * (away + far)
                        bounds[rows, branch] = np.maximum(bound, least[chosen == number]).clip(0)
        return best, squares


def _searched(tree, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            vectors = matrix(part.column("steps"))
            yield part, vectors, *tree.value.nearest(vectors)


def _sums(tree) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's sum of vectors for each cluster and entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = tree.value.centroids.shape
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[0], np.int64)
        for _, vectors, cluster, _ in _searched(tree, batches):
            np.add.at(sums, cluster, vectors)
            counts += np.bincount(cluster, minlength=shape[0])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    return add


def _assigned(tree) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, squares in _searched(tree, batches):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(squares)], ["vec_id", "cluster", "distance"])

    return assign


def cluster_vectors(
    vectors: DataFrame, column: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS
) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` of each vector.

    Entries become whole steps of 1 / SCALE, rounded down, and all arithmetic is exact. The
    first centroids are the vectors with the smallest hashes of their ids. Each round moves
    every centroid to the mean of its vectors, rounded down; one without vectors stays.
    ``distance`` is squared; ``cluster_inertia`` and ``inertia`` sum it over the cluster and
    over all. Vectors that are null, of another length or hold null or non-finite entries are
    left out; with fewer vectors than clusters, each is a centroid; an empty table gives no
    rows. Only the centroids, and their sums, pass through the driver.
    """
    spark = vectors.sparkSession
    steps = F.transform(column, lambda x: F.floor(x.cast("double") * SCALE))
    kept = vectors.where(is_finite(column) & (F.size(column) == dimensions)).select("vec_id", steps.alias("steps"))
    rank = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(rank, "steps").limit(clusters).select("steps").collect()
    centroids = np.array([row["steps"] for row in first], np.int64).reshape(-1, dimensions)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, cluster int, distance bigint"
    if not len(centroids):
        nothing = "cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        return spark.createDataFrame([], f"{schema}, {nothing}")
    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))
        sums = kept.select("steps").mapInArrow(_sums(tree), "cluster bigint, n bigint, sums array<bigint>")
        entries = sums.select("cluster", "n", F.posexplode("sums").alias("entry", "value"))
        means = entries.groupBy("cluster", "entry").agg(F.sum("value").alias("total"), F.sum("n").alias("n")).collect()
        centroids = centroids.copy()
        for row in means:
            centroids[row["cluster"], row["entry"]] = row["total"] // row["n"]
    tree = spark.sparkContext.broadcast(VantageTree(centroids))
    placed = kept.mapInArrow(_assigned(tree), schema)
    inertia = {row["cluster"]: row["inertia"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(k, inertia.get(k, 0), sum(inertia.values()), digest) for k, digest in enumerate(digests)]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

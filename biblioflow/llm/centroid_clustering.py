"""Centroid clustering of vectors through a vector-approximation file.

Each component is also stored as a four-bit cell, one of sixteen ranges of
its dimension.  A lookup table per round gives, for every cell and centroid,
the least and greatest squared difference within the cell; added up over
the dimensions, they bound the distance of a vector to each centroid.  Only
where the bounds of several centroids overlap are distances worked out from
the full vector.

Vectors are whole numbers, and so are all sums and distances: the result
does not depend on how the table is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.llm.common import stored
from biblioflow.sources.tables import read_table

WIDTH, CLUSTERS, ROUNDS, SCALE = 64, 40, 5, 256
#: Ranges per dimension: a cell takes four bits, two cells a byte.
CELLS = 16
#: Scaled components beyond this size count as this size, so that distances fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(embeddings: DataFrame, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(scale * x), of the usable rows."""
    finite = lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")), F.lit(False))
    scaled = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    usable = embeddings.where((F.size("embedding") == width) & F.forall("embedding", finite))
    return usable.select(F.col("vec_id").cast("long"), F.transform("embedding", scaled).alias("vector"))


def cell_bounds(vectors: DataFrame, width: int) -> np.ndarray:
    """Lower bounds of the cells of each dimension, and one past its greatest value: about equally many vectors a cell."""
    shares = [i / CELLS for i in range(1, CELLS)]
    ranges = vectors.select(F.posexplode("vector")).groupBy("pos").agg(
        F.min("col").alias("low"), F.percentile_approx("col", shares, 1000).alias("cuts"), F.max("col").alias("high")
    )
    bounds = np.zeros((width, CELLS + 1), dtype=np.int64)
    for row in ranges.collect():  # one row per dimension
        bounds[row.pos] = [row.low, *row.cuts, row.high + 1]
    return bounds


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def approximated(vectors: DataFrame, bounds: np.ndarray) -> DataFrame:
    """The vectors with their ``cells``, two dimensions a byte."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["vector"])
            cell = np.stack([np.searchsorted(cuts[1:-1], values[:, d], side="right") for d, cuts in enumerate(bounds)], axis=1)
            packed = (cell[:, ::2] << 4 | cell[:, 1::2]).astype(np.uint8)
            yield pa.record_batch([batch["vec_id"], pa.array([row.tobytes() for row in packed], pa.binary()), batch["vector"]],
                                  ["vec_id", "cells", "vector"])

    return vectors.mapInArrow(cells, "vec_id long, cells binary, vector array<int>")


class Centroids:
    """Centroids with the distance bounds of every cell."""

    def __init__(self, points: np.ndarray, bounds: np.ndarray):
        self.points = points
        low, high = bounds[:, :-1, None], bounds[:, 1:, None] - 1
        place = points.T[:, None, :]
        gap = np.maximum(np.maximum(low - place, place - high), 0) ** 2
        reach = np.maximum(abs(low - place), abs(high - place)) ** 2
        # One table per byte of cells, for its 256 pairs of cells.
        self.least, self.most = ((t[::2, :, None] + t[1::2, None]).reshape(len(bounds) // 2, CELLS * CELLS, -1) for t in (gap, reach))

    def nearest(self, cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of each vector, the smaller one of equals."""
        least, most = (sum(table[cells[:, d]] for d, table in enumerate(tables)) for tables in (self.least, self.most))
        possible = least <= most.min(axis=1)[:, None]
        found = possible.argmax(axis=1)
        open_ = np.flatnonzero(possible.sum(axis=1) > 1)
        row, centroid = np.nonzero(possible[open_])
        exact = np.full((len(open_), len(self.points)), np.iinfo(np.int64).max)
        exact[row, centroid] = ((vectors[open_[row]] - self.points[centroid]) ** 2).sum(axis=1)
        found[open_] = exact.argmin(axis=1)
        return found


def _assigned(centroids: Centroids, batches: Iterator[pa.RecordBatch], rows: int = 1024):
    """Ids, vectors and nearest centroids, a bounded number of rows at a time."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            part = batch.slice(low, rows)
            vectors = _matrix(part["vector"])
            cells = np.frombuffer(b"".join(part["cells"].to_pylist()), dtype=np.uint8).reshape(len(vectors), -1)
            yield part["vec_id"], vectors, centroids.nearest(cells, vectors)


def _cluster_sums(centroids: Centroids) -> Callable:
    """Per task and cluster: how many vectors it has, and their sum."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids.points), np.zeros(len(centroids.points), dtype=np.int64)
        for _, vectors, found in _assigned(centroids, batches):
            np.add.at(sums, found, vectors)
            counts += np.bincount(found, minlength=len(counts))
        yield pa.record_batch([pa.array(np.arange(len(counts), dtype=np.int32)), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                              ["cluster", "n", "sums"])

    return add_up


def _distances(centroids: Centroids) -> Callable:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, found in _assigned(centroids, batches):
            far = ((vectors - centroids.points[found]) ** 2).sum(axis=1)
            yield pa.record_batch([ids, pa.array(found.astype(np.int32)), pa.array(far)], ["vec_id", "cluster", "distance"])

    return measure


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of each vector.

    ``embeddings`` holds ``vec_id`` and ``embedding``; other columns are
    left alone.  Vectors of another length than ``width`` (an even number),
    null ones and those with a null or non-finite component give no row.
    The first centroids are the vectors whose ids come first by the SHA-256
    of ``2:<vec_id>``; there are fewer if the table has fewer vectors.  Each
    of the ``rounds`` moves every centroid with vectors to their mean,
    rounded down.  Distances are squared, ties go to the smaller cluster
    number.  Repeated rows count and are returned each time; a row without
    an id is clustered but is no first centroid.
    """
    spark = embeddings.sparkSession
    vectors = stored(whole_vectors(embeddings, width), "vectors")
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(order, "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    bounds = cell_bounds(vectors, width)
    file = stored(approximated(vectors, bounds), "approximations")
    points = np.array([row.vector for row in first], dtype=np.int64)
    for _ in range(rounds):
        parts = file.mapInArrow(_cluster_sums(Centroids(points, bounds)), "cluster int, n long, sums array<long>")
        totals = parts.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
        for row in totals.where("n > 0").collect():  # one row per cluster and dimension
            points[row.cluster, row.pos] = row.total // row.n
    placed = stored(file.mapInArrow(_distances(Centroids(points, bounds)), "vec_id long, cluster int, distance long"), "clusters")
    inertia = {row.cluster: int(row.total) for row in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    most = (1 << 63) - 1
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in points.tolist()]
    summary = [(c, min(total, most), min(sum(inertia.values()), most), digests[c]) for c, total in inertia.items()]
    named = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))

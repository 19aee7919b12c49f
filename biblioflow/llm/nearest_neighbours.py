"""Approximate nearest neighbours by small-world graphs, one per shard.

Each shard links its vectors in layers: every vector is in the lowest
layer and ever fewer reach the next.  A vector keeps links to near
vectors in different directions, and the links of a layer are one flat
array.  A query enters at the top, walks to its nearest vector there, and
goes on below; the lowest layer is searched with a wider front.  The
shards' findings are merged per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblioflow.sources.tables import read_table

NEIGHBOURS = 10
SHARD_ROWS = 20_000
#: Links per vector in the lowest layer and above, and candidates they are chosen from.
LINKS, UPPER_LINKS, CANDIDATES = 32, 16, 64
#: Vectors kept in view by a search of the lowest layer.
FRONT = 128
#: Share of a layer's vectors that reach the next one.
RISE = 1 / 16


def nearest_among_earlier(vectors: np.ndarray, count: int, block: int = 512) -> Iterator[tuple[int, np.ndarray]]:
    """For each vector its ``count`` nearest among those before it, nearest first."""
    squares = (vectors**2).sum(axis=1)
    for start in range(0, len(vectors), block):
        end = min(start + block, len(vectors))
        distances = squares[:end] - 2 * vectors[start:end] @ vectors[:end].T
        distances[:, start:end][np.triu_indices(end - start)] = np.inf
        for row in range(end - start):
            own = distances[row, : start + row]
            near = np.argpartition(own, count)[:count] if len(own) > count else np.arange(len(own))
            yield start + row, near[np.argsort(own[near], kind="stable")]


def spread_links(vectors: np.ndarray, own: int, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of ``near``: first those closer to ``own`` than to any chosen before, then the nearest others."""
    if len(near) <= most:
        return near
    points = vectors[near]
    to_own = ((points - vectors[own]) ** 2).sum(axis=1)
    between = to_own[:, None] * 0 + (points**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * points @ points.T
    blocked = np.zeros(len(near), dtype=bool)
    chosen = []
    for i in range(len(near)):
        if not blocked[i]:
            chosen.append(i)
            blocked |= between[i] < to_own
            if len(chosen) == most:
                break
    rest = np.setdiff1d(np.arange(len(near)), chosen)[: most - len(chosen)]
    return near[np.concatenate([np.array(chosen, dtype=np.int64), rest])]


class SmallWorld:
    """The layered graph of one shard; ``links[layer]`` is a flat array with ``-1`` for no link."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors = vectors.astype(np.float32)
        self.layers: list[np.ndarray] = []
        self.links: list[np.ndarray] = []
        random = np.random.default_rng(seed)
        members = random.permutation(len(vectors))
        while len(members):
            most = LINKS if not self.layers else UPPER_LINKS
            self.layers.append(members)
            self.links.append(self._link(members, most))
            if len(members) <= UPPER_LINKS:
                break
            members = members[: max(1, int(len(members) * RISE))]

    def _link(self, members: np.ndarray, most: int) -> np.ndarray:
        """Link each member to earlier ones and back, and thin out the lists that grow too long."""
        points = self.vectors[members]
        lists: list[list[int]] = [[] for _ in members]
        for own, near in nearest_among_earlier(points, CANDIDATES):
            for other in spread_links(points, own, near, most // 2).tolist():
                lists[own].append(other)
                lists[other].append(own)
        flat = np.full((len(self.vectors), most), -1, dtype=np.int32)
        for own, others in enumerate(lists):
            near = np.array(others, dtype=np.int64)
            if len(near) > most:
                near = near[np.argsort(((points[near] - points[own]) ** 2).sum(axis=1), kind="stable")]
                near = spread_links(points, own, near, most)
            flat[members[own], : len(near)] = members[near]
        return flat

    def search(self, query: np.ndarray, front: int = FRONT) -> np.ndarray:
        """Rows of the vectors nearest to ``query`` that the walk finds, at most ``front``."""
        if not self.layers:
            return np.zeros(0, dtype=np.int64)
        entry = [int(self.layers[-1][0])]
        for layer in range(len(self.layers) - 1, -1, -1):
            entry = self._walk(query, entry, layer, front if layer == 0 else 8)
        return np.array(entry, dtype=np.int64)

    def _walk(self, query: np.ndarray, entry: list[int], layer: int, front: int) -> list[int]:
        links, vectors = self.links[layer], self.vectors
        seen = np.zeros(len(vectors), dtype=bool)
        seen[entry] = True
        first = ((vectors[entry] - query) ** 2).sum(axis=1).tolist()
        todo = sorted(zip(first, entry))
        held = [(-distance, node) for distance, node in todo]
        heapq.heapify(held)
        while todo:
            distance, node = heapq.heappop(todo)
            if len(held) >= front and distance > -held[0][0]:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[~seen[near]]
            seen[near] = True
            away = vectors[near] - query
            for far, other in zip(np.einsum("ij,ij->i", away, away).tolist(), near.tolist()):
                if len(held) < front:
                    heapq.heappush(held, (-far, other))
                elif far < -held[0][0]:
                    heapq.heapreplace(held, (-far, other))
                else:
                    continue
                heapq.heappush(todo, (far, other))
        return [node for _, node in sorted(held, reverse=True)]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of the ``count`` nearest found per query.

    ``vectors`` and ``queries`` hold ``vec_id`` and ``embedding``; a vector
    is no neighbour of the query with its id, and only vectors of one
    length are compared.  Vectors that are null, zero or hold a null or
    non-finite number take no part.  Equal vectors share one place in the
    graph with their smallest ids, so a common vector cannot crowd out
    others; ties go to the smaller id.
    """
    usable = (
        F.forall("embedding", lambda x: F.coalesce(x.between(-3.4028235e38, 3.4028235e38), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0)
    )
    columns = ["vec_id", F.col("embedding").cast("array<float>").alias("embedding"), F.size("embedding").alias("width")]
    points = vectors.where(usable).select(*columns).distinct()
    asked = queries.where(usable).select(*columns).distinct()
    same = Window.partitionBy("embedding").orderBy("vec_id")
    smallest = points.withColumn("place", F.row_number().over(same)).where(F.col("place") <= count + 1)
    distinct = smallest.groupBy("embedding", "width").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    shards = max(1, round(vectors.count() / shard_rows))
    shard = F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")
    held = distinct.select("width", shard.alias("shard"), F.lit(0).alias("role"), "ids", "embedding")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    sent = asked.select("width", every, F.lit(1).alias("role"), F.array("vec_id").alias("ids"), "embedding")

    def closest(graph: SmallWorld, exact: np.ndarray, ids: list[list[int]], query_id: int, query: np.ndarray) -> list[tuple]:
        found = graph.search(query.astype(np.float32))
        distances = np.sqrt(((exact[found] - query) ** 2).sum(axis=1)).tolist()
        rows = sorted((d, i) for d, row in zip(distances, found.tolist()) for i in ids[row] if i != query_id)
        return [(query_id, i, d) for d, i in rows[:count]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = graph = exact = None
        rows: list[np.ndarray] = []
        ids: list[list[int]] = []
        for batch in batches:
            found = []
            columns = (batch[name].to_pylist() for name in ("width", "shard", "role", "ids"))
            for *place, role, own, vector in zip(*columns, batch["embedding"]):
                if place != current:
                    current, graph, rows, ids = place, None, [], []
                point = vector.values.to_numpy().astype(np.float64)
                if role == 0:
                    rows.append(point)
                    ids.append(own)
                elif rows:
                    if graph is None:
                        exact = np.stack(rows)
                        graph = SmallWorld(exact)
                    found += closest(graph, exact, ids, own[0], point)
            queries_, near, scores = zip(*found) if found else ((), (), ())
            yield pa.record_batch(
                [pa.array(queries_, pa.int64()), pa.array(near, pa.int64()), pa.array(scores, pa.float64())],
                ["query_id", "vec_id", "score"],
            )

    dealt = held.unionByName(sent).repartition(shards, "width", "shard").sortWithinPartitions("width", "shard", "role")
    merged = dealt.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every hundredth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))

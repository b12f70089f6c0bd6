"""Exact k-means that rescans only the vectors whose nearest centroid may have changed.

A vector's gap is how much farther its second-nearest centroid is than its
nearest.  Centroids that move narrow it by no more than they drift.  So each
cluster keeps its vectors in a heap ordered by gap plus the drift accumulated
when the gap was measured; the tops that the drift has reached since are
popped and measured again, and all others stay where they are.

Vectors lie in blocks that are dealt out once and stay cached; a round reads and
writes the heaps alone.  Only sums per cluster reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sources.tables import new_work_path

_BLOCK = 4096
#: Rounding of distances is far below this share of them.
_MARGIN = 1e-9
#: Squared distances of vectors within this size fit a long.
_LARGEST = 1 << 27
_BLOCKS = "block long, ids binary, weights binary"
_STATE = "block long, clusters binary, heaps binary, cluster int, n long, sums array<long>"


def _blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Blocks of up to 4096 vectors, each in one row."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                part = batch.iloc[at : at + _BLOCK]
                weights = np.stack(part["weights"].to_numpy()).astype(np.int64)
                if len(weights) and abs(weights).max() > _LARGEST:
                    raise ValueError(f"components must be within {_LARGEST}")
                ids = part["vec_id"].to_numpy(np.int64).tobytes()
                name = int.from_bytes(hashlib.sha256(ids).digest()[:8], "little", signed=True)
                yield pd.DataFrame([[name, ids, weights.tobytes()]], columns=["block", "ids", "weights"])

    return vectors.where(F.size("weights") == dimensions).mapInPandas(packed, _BLOCKS)


def squared_distances(weights: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([np.square(weights - c).sum(axis=1) for c in centroids], axis=1)


def _measured(weights: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, the lower number on ties, and its gap."""
    squared = squared_distances(weights, centroids)
    nearest = squared.argmin(axis=1)
    ordered = np.sqrt(np.partition(squared, min(1, len(centroids) - 1), axis=1)[:, :2].astype(float))
    gap = ordered[:, -1] * (1 - _MARGIN) - ordered[:, 0] * (1 + _MARGIN) if len(centroids) > 1 else np.full(len(weights), np.inf)
    return nearest, gap


class Heaps:
    """The vectors of a block by cluster, the smallest gap on top; ``drift`` is what each cluster has accumulated."""

    def __init__(self, clusters: int, raw: bytes | None = None):
        entries = np.frombuffer(raw or b"", dtype=[("cluster", "<i4"), ("place", "<i4"), ("expires", "<f8")])
        self.of = [entries[entries["cluster"] == c] for c in range(clusters)]

    def _opened(self, cluster: int) -> list[tuple[float, int]]:
        """A cluster's heap as a list that can change; untouched heaps stay as they were read."""
        heap = self.of[cluster]
        return heap if isinstance(heap, list) else list(zip(heap["expires"].tolist(), heap["place"].tolist()))

    def expired(self, drift: np.ndarray) -> list[int]:
        """Pops the vectors whose gap the drift has used up."""
        popped = []
        for c, entries in enumerate(self.of):
            if len(entries) and (entries[0][0] if isinstance(entries, list) else entries[0]["expires"]) <= drift[c]:
                heap = self._opened(c)
                while heap and heap[0][0] <= drift[c]:
                    popped.append(heappop(heap)[1])
                self.of[c] = heap
        return popped

    def push(self, places: np.ndarray, clusters: np.ndarray, gaps: np.ndarray, drift: np.ndarray) -> None:
        for c in np.unique(clusters).tolist():
            own = clusters == c
            new = list(zip((gaps[own] + drift[c]).tolist(), places[own].tolist()))
            heap = self._opened(c)
            if len(new) > len(heap):
                heap += new
                heapify(heap)
            else:
                for entry in new:
                    heappush(heap, entry)
            self.of[c] = heap

    def tobytes(self) -> bytes:
        """The heaps as they are; read back, they need no new order."""
        kind = [("cluster", "<i4"), ("place", "<i4"), ("expires", "<f8")]
        return b"".join((np.array([(c, place, expires) for expires, place in h], kind) if isinstance(h, list) else h).tobytes() for c, h in enumerate(self.of))


def _round(blocks: Iterator[pd.DataFrame], centroids: np.ndarray, drift: np.ndarray) -> Iterator[pd.DataFrame]:
    """Moves vectors whose nearest centroid changed; per task, tells each cluster's change in number and sums."""
    k, d = centroids.shape
    n, sums = np.zeros(k, np.int64), np.zeros((k, d), np.int64)
    for batch in blocks:
        for row in batch.itertuples(index=False):
            weights = np.frombuffer(row.weights, np.int64).reshape(-1, d)
            first = row.heaps is None
            heaps = Heaps(k, row.heaps)
            clusters = np.full(len(weights), -1, np.int32) if first else np.frombuffer(row.clusters, np.int32).copy()
            places = np.arange(len(weights)) if first else np.array(sorted(heaps.expired(drift)), np.int64)
            if len(places):
                nearest, gaps = _measured(weights[places], centroids)
                moved = clusters[places] != nearest
                for sign, side in ((-1, clusters[places][moved]), (1, nearest[moved])):
                    known = side >= 0
                    np.add.at(n, side[known], sign)
                    np.add.at(sums, side[known], sign * weights[places][moved][known])
                clusters[places] = nearest
                heaps.push(places, nearest, gaps, drift)
            yield pd.DataFrame([[row.block, clusters.tobytes(), heaps.tobytes(), None, None, None]], columns=["block", "clusters", "heaps", "cluster", "n", "sums"])
    changed = np.flatnonzero((n != 0) | sums.any(axis=1))
    if len(changed):
        yield pd.DataFrame({"block": None, "clusters": None, "heaps": None, "cluster": changed, "n": n[changed], "sums": list(sums[changed])})


def k_means(vectors: DataFrame, start: list[list[int]], rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance), centroids) after ``rounds`` of moving the centroids and a last assignment.

    ``vectors`` has (vec_id, weights), weights being whole numbers; vectors
    that are null or of another length than ``start`` take no part.  Ties go to
    the lower cluster; a centroid moves to the rounded-down mean of its vectors
    and stays if it has none.  Distances are squared.  Repeated rows each count.
    """
    spark = vectors.sparkSession
    centroids = np.array(start, np.int64)
    k, d = centroids.shape
    path = new_work_path(spark, "k-means")
    _blocks(vectors, d).write.parquet(f"{path}/blocks")
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = spark.read.parquet(f"{path}/blocks").repartition(slots, "block").persist(StorageLevel.MEMORY_AND_DISK)
    drift, n, sums = np.zeros(k), np.zeros(k, object), np.zeros((k, d), object)
    state = spark.createDataFrame([], _STATE)
    for turn in range(rounds + 1):
        known = state.where("block is not null").select("block", "clusters", "heaps")
        moved = held.join(known, "block", "left").select("block", "weights", "clusters", "heaps")
        moved.mapInPandas(lambda blocks, c=centroids, a=drift: _round(blocks, c, a), _STATE).write.parquet(f"{path}/{turn}")
        state = spark.read.schema(_STATE).parquet(f"{path}/{turn}")
        if turn == rounds:
            break
        changes = state.where("cluster is not null").select("cluster", "n", F.posexplode("sums").alias("at", "change"))
        for r in changes.groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("change").alias("change")).collect():
            n[r["cluster"]] += r["n"] if r["at"] == 0 else 0
            sums[r["cluster"], r["at"]] += r["change"]
        new = np.array([[s // n[c] for s in sums[c]] if n[c] else centroids[c].tolist() for c in range(k)], np.int64)
        steps = np.sqrt(np.square((new - centroids).astype(float)).sum(axis=1)) * (1 + _MARGIN)
        # A cluster's own step and the longest one of the others narrow its gaps.
        drift = drift + steps + np.array([max([0.0, *np.delete(steps, c)]) for c in range(k)])
        centroids = new

    def assigned(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in blocks:
            for row in batch.itertuples(index=False):
                clusters = np.frombuffer(row.clusters, np.int32)
                off = np.frombuffer(row.weights, np.int64).reshape(-1, d) - centroids[clusters]
                yield pd.DataFrame({"vec_id": np.frombuffer(row.ids, np.int64), "cluster": clusters, "distance": np.square(off).sum(axis=1)})

    # Reads the stored blocks, so that the cached ones can go.
    last = spark.read.parquet(f"{path}/blocks").join(state.where("block is not null").select("block", "clusters"), "block")
    last.mapInPandas(assigned, "vec_id long, cluster int, distance long").write.parquet(f"{path}/assigned")
    held.unpersist()
    return spark.read.parquet(f"{path}/assigned"), centroids


def first_vectors(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """``k`` vectors to start from, chosen by a hash of their ids; all of them if there are fewer."""
    order = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    return [list(r["weights"]) for r in vectors.orderBy(order, "weights").limit(k).collect()]

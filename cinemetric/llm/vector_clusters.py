"""Clusters vectors around centroids with exact integer distances from bit planes.

Vectors of 64 integers are cut into bit planes: one 64-bit number holds the same
bit of all components. The dot product of two vectors is then a weighted sum of
the bits that pairs of their planes have in common, which takes an AND and a
popcount per pair. Nothing is rounded, so ties and reruns are exact.

The planes are saved once. Each round is one pass over them, in which a task
returns a row of sums per cluster, so only the centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.saving import saved

#: Components of a vector, one for each bit of a plane.
SIZE = 64
#: Bits of a component at most, so that any sum of squares fits in 64 bits.
MOST_BITS = 28


def _weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts; the last plane has the sign."""
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of rows of 64 integers."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def unpack(planes: np.ndarray) -> np.ndarray:
    """The integers that `pack` was given."""
    values = np.zeros((len(planes), SIZE), np.int64)
    for plane, weight in zip(planes.T, _weights(planes.shape[1]), strict=True):
        bits = np.unpackbits(np.ascontiguousarray(plane).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        values += weight * bits
    return values


def dot(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Dot product of each row of planes with one vector's planes."""
    weights, out = _weights(planes.shape[1]), np.zeros(len(planes), np.int64)
    for plane, weight in zip(other, weights, strict=True):
        out += weight * (np.bitwise_count(planes & plane) @ weights)
    return out


def nearest(planes: np.ndarray, norm: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first among equals, and its squared distance."""
    own = pack(centroids, planes.shape[1])
    distance = np.array([norm - 2 * dot(planes, c) + square for c, square in zip(own, (centroids**2).sum(axis=1), strict=True)])
    return distance.argmin(axis=0), distance.min(axis=0)


def _arrays(batch: pa.RecordBatch, planes: int) -> tuple[np.ndarray, np.ndarray]:
    return batch["planes"].flatten().to_numpy().view(np.uint64).reshape(-1, planes), batch["norm"].to_numpy()


def _cluster_sums(packed: DataFrame, planes: int, centroids: np.ndarray) -> list[tuple[int, int, int, list[int]]]:
    """Per cluster that has vectors: its number, size, summed distance and summed components."""
    names = [f"c{i}" for i in range(SIZE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), SIZE + 2), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows, norm = _arrays(batch, planes)
                cluster, distance = nearest(rows, norm, centroids)
                order = np.argsort(cluster, kind="stable")
                first = np.flatnonzero(np.diff(cluster[order], prepend=-1))
                each = np.column_stack([np.ones_like(distance), distance, unpack(rows)])
                sums[cluster[order][first]] += np.add.reduceat(each[order], first)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), *map(pa.array, sums.T)], ["cluster", "n", "inertia", *names])

    rows = packed.mapInArrow(run, ", ".join(f"{c} bigint" for c in ("cluster", "n", "inertia", *names)))
    totals = rows.groupBy("cluster").agg(*(F.sum(c).alias(c) for c in ("n", "inertia", *names))).where("n > 0")
    return [(r[0], r[1], r[2], list(r[3:])) for r in totals.collect()]


def centroid_clusters(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per usable vector: key, cluster, distance (squared), cluster_inertia, inertia and centroid.

    Components are multiplied by `scale` and rounded down. Vectors that are
    null, don't have 64 components, or hold nulls or numbers that aren't finite
    are left out. The first centroids are vectors drawn by a hash of `seed` and
    key; fewer vectors than clusters give fewer clusters. Each of the `rounds`
    assigns all vectors to the nearest centroid and moves each centroid to the
    mean of its vectors, rounded down; one without vectors stays. Equal
    distances go to the smaller number. Rows that share a key are vectors of
    their own. Scaled components of 2^27 or more raise an error, as their
    distances don't fit in 64 bits.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    kept = vectors.where((F.size(vector) == SIZE) & usable).select(F.col(key).alias("key"), whole.alias("whole"))
    low, high = kept.agg(F.min(F.array_min("whole")), F.max(F.array_max("whole"))).first()
    planes = max((x if x >= 0 else ~x).bit_length() for x in (low or 0, high or 0)) + 1
    if planes > MOST_BITS:
        raise ValueError(f"components times {scale} must be under 2^{MOST_BITS - 1} in size")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["whole"].flatten().to_numpy().reshape(-1, SIZE)
            flat = pa.array(pack(values, planes).view(np.int64).ravel())
            rows = pa.FixedSizeListArray.from_arrays(flat, planes).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"key": batch["key"], "planes": rows, "norm": (values**2).sum(axis=1)})

    kind = kept.schema["key"].dataType.simpleString()
    drawn = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256), "whole").limit(clusters)
    centroids = np.array([r.whole for r in drawn.collect()], np.int64).reshape(-1, SIZE)
    packed = saved(kept.mapInArrow(run, f"key {kind}, planes array<bigint>, norm bigint"))
    for _ in range(rounds if len(centroids) else 0):
        for number, n, _, sums in _cluster_sums(packed, planes, centroids):
            centroids[number] = [x // n for x in sums]
    inertia = {number: total for number, _, total, _ in _cluster_sums(packed, planes, centroids)} if len(centroids) else {}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(*_arrays(batch, planes), centroids)
                yield pa.RecordBatch.from_pydict({"key": batch["key"], "cluster": cluster.astype(np.int32), "distance": distance})

    about = [(number, total, sum(inertia.values()), centroids[number].tolist()) for number, total in inertia.items()]
    about = packed.sparkSession.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    assigned = packed.mapInArrow(assign, f"key {kind}, cluster int, distance bigint")
    return assigned.join(F.broadcast(about), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def cluster_report(vectors: DataFrame) -> DataFrame:
    """Clusters of the embeddings, with a checksum in place of each centroid."""
    found = centroid_clusters(vectors.select("vec_id", "embedding"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))

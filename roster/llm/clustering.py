"""k-means clusters of vectors, where a round looks only at vectors that may change their cluster.

A vector's gap is how much nearer its own centroid is than the second nearest.  It
keeps its cluster until the centroids have moved by more than that, so each cluster
keeps a heap of its vectors ordered by the total drift at which their gap is used
up.  A round pops the vectors whose gap has expired, compares them with all centroids
exactly, and pushes them back with a new gap.  All others aren't read.

The heaps are tables in the shared folder: every file is sorted by cluster and expiry,
so a heap's top is the head of a sorted run, and a filter on the expiry skips the rest
of the file.  Vectors that are pushed back go to a new table.  Their old rows stay where
they are and are passed over, since the drift that popped them only grows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster.llm.tables import stored

# Larger components are cut to this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
HEAP = "vec_id {kind}, point binary, was int, cluster int, expires double"


def whole_steps(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components as whole numbers: floor(scale * x)."""
    with np.errstate(over="ignore"):
        return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def packed(points: np.ndarray) -> pa.Array:
    """One binary value per point, of 2 bytes a component if all points of the batch allow it, else of 4."""
    width = "<i2" if not len(points) or np.abs(points).max() < 1 << 15 else "<i4"
    return pa.array([p.tobytes() for p in points.astype(width)], pa.binary())


def unpacked(column: pa.Array, dims: int) -> np.ndarray:
    """The points again, whichever width each has."""
    rows = [np.frombuffer(p.as_buffer(), "<i2" if len(p.as_buffer()) == 2 * dims else "<i4") for p in column]
    return np.array(rows, np.int64).reshape(-1, dims)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid."""
    small = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) < 1 << 20
    kind = np.float64 if small else np.int64  # up to 2**53 floats are exact, and faster
    inner = (points.astype(kind) @ centroids.T.astype(kind)).astype(np.int64)
    return (points**2).sum(1)[:, None] - 2 * inner + (centroids**2).sum(1)


def _pushed(ids: pa.Array, points: np.ndarray, was: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> pa.RecordBatch:
    """Heap rows of points compared with all centroids; of equally near ones the first wins."""
    squared = squared_distances(points, centroids)
    cluster = squared.argmin(1)
    two = np.sqrt(np.partition(squared, 1, axis=1)[:, :2]) if len(centroids) > 1 else np.array([[0.0, np.inf]] * len(points)).reshape(-1, 2)
    # less by more than the rounding of the roots, so a gap never expires too late
    gap = two[:, 1] * (1 - 1e-9) - two[:, 0] * (1 + 1e-9)
    columns = [ids, packed(points), pa.array(was, pa.int32()), pa.array(cluster, pa.int32()), pa.array(drift[cluster] + gap)]
    return pa.RecordBatch.from_arrays(columns, ["vec_id", "point", "was", "cluster", "expires"])


def _moved_sums(heap: DataFrame, clusters: int, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """What a table's vectors change in each cluster's count and componentwise sum."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((clusters, dims + 1), np.int64)
        for batch in batches:
            ones = np.hstack([unpacked(batch.column(0), dims), np.ones((len(batch), 1), np.int64)])
            was, now = (batch.column(i).to_numpy() for i in (1, 2))
            np.add.at(change, now, ones)
            np.subtract.at(change, was[was >= 0], ones[was >= 0])
        at = np.nonzero(change)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(change[at])], ["cluster", "place", "change"])

    moved = heap.where("was != cluster").select("point", "was", "cluster")
    sums = moved.mapInArrow(partial, "cluster long, place long, change long").groupBy("cluster", "place").agg(F.sum("change").alias("change"))
    total = np.zeros((clusters, dims + 1), np.int64)
    for row in sums.collect():  # at most one row per centroid component
        total[row["cluster"], row["place"]] = row["change"]
    return total[:, dims], total[:, :dims]


def _of_cluster(values: np.ndarray) -> Column:
    return F.element_at(F.array(*(F.lit(float(v)) for v in values)), F.col("cluster") + 1)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    dims: int = 64,
    scale: int = 256,
    salt: str = "",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Per vector: its id, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Vectors with another number of components than ``dims``, or with one that is null or
    not finite, are left out; the others are clustered in whole steps of 1 / ``scale``.
    The first centroids are the vectors with the smallest SHA-256 of ``salt`` and id.
    Each round assigns every vector to the nearest centroid, of equally near ones to that
    of the lowest number, then moves each centroid to the floor of its vectors' mean; one
    without vectors stays.  At the end vectors are assigned once more.  ``distance`` is
    squared, the inertias are its sums, and a centroid's hash is that of its components
    joined by commas.

    Repeated rows and ids count as vectors of their own.  Vectors without an id are
    clustered, but become first centroids only if there are too few others.  With fewer
    vectors than ``clusters`` there are fewer clusters, and an empty table gives no rows.
    Other columns are not read.
    """
    spark, kind = vectors.sparkSession, vectors.schema[id_col].dataType.simpleString()
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where((F.size(vector_col) == dims) & finite).select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    named = valid.select(F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256).alias("name"), "vector")
    first = named.orderBy(F.asc_nulls_last("name"), "vector").limit(clusters).collect()
    result = f"{id_col} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    centroids = whole_steps(np.array([row["vector"] for row in first]), scale)
    k, drift, heap_schema = len(centroids), np.zeros(len(centroids)), HEAP.format(kind=kind)

    def all_pushed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = whole_steps(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims), scale)
            yield _pushed(batch.column(0), points, np.full(len(points), -1), centroids, drift)

    def pushed_back(centroids: np.ndarray, drift: np.ndarray) -> object:
        def push(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _pushed(batch.column(0), unpacked(batch.column(1), dims), batch.column(2).to_numpy(), centroids, drift)

        return push

    def heap(rows: DataFrame) -> DataFrame:
        return stored(rows.sortWithinPartitions("cluster", "expires"), "cluster-heaps")

    heaps = [heap(valid.mapInArrow(all_pushed, heap_schema))]
    counts, sums = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
    for _ in range(rounds):
        counts, sums = (a + b for a, b in zip((counts, sums), _moved_sums(heaps[-1], k, dims), strict=True))
        moved = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        step = np.sqrt(((moved - centroids) ** 2).sum(1)) * (1 + 1e-9)
        others = np.array([np.delete(step, j).max(initial=0) for j in range(k)])
        before, drift, centroids = drift, drift + step + others, moved
        # rows of older tables that an earlier drift has popped are in a newer table by now
        live = [h.where(F.col("expires") > _of_cluster(before)) for h in heaps[:-1]] + heaps[-1:]
        expired = [h.where((F.col("expires") <= float(drift.max())) & (F.col("expires") <= _of_cluster(drift))) for h in live]
        popped = reduce(DataFrame.union, expired).select("vec_id", "point", "cluster")
        heaps.append(heap(popped.mapInArrow(pushed_back(centroids, drift), heap_schema)))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = unpacked(batch.column(1), dims) - centroids[batch.column(2).to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array((away**2).sum(1))], ["vec_id", "cluster", "distance"])

    live = [h.where(F.col("expires") > _of_cluster(drift)) for h in heaps[:-1]] + heaps[-1:]
    placed = reduce(DataFrame.union, live).select("vec_id", "point", "cluster")
    placed = stored(placed.mapInArrow(measured, f"vec_id {kind}, cluster int, distance long"), "clustered")
    inertia = dict(placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    most = (1 << 63) - 1
    total = min(most, int(sum(inertia.values())))
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(j, min(most, int(v)), total, names[j]) for j, v in inertia.items()]
    # one row per cluster
    facts = F.broadcast(spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return placed.join(facts, "cluster").select(F.col("vec_id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

"""Centroid clustering of integer vectors, with an equal-average equal-variance search for the nearest centroid."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchscope.session import materialize

# Integer components stay below this, so that squared distances fit 64 bits.
LARGEST = 2**27

# Covers rounding of the two bounds, which are computed in floating point.
MARGIN = 1 - 1e-9


def spread(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The norm of each vector after its mean is taken from every component."""
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    return np.sqrt(np.maximum(squares - sums.astype(np.float64) ** 2 / vectors.shape[1], 0))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number.

    Centroids are sorted by component sum and scanned outward from the vector's
    own sum.  With n components, a squared distance is at least (difference of
    sums)² / n, plus the squared difference of spreads.  The first bound only
    grows outward, so once it exceeds the best distance the scan ends; the
    second skips single centroids.  All others are compared in exact integers.
    """
    sums, dims = vectors.sum(1), vectors.shape[1]
    order = np.argsort(centroids.sum(1), kind="stable")
    ranked = centroids[order]
    ranked_sums = ranked.sum(1)
    width, ranked_width = spread(vectors, sums), spread(ranked, ranked_sums)
    right = np.searchsorted(ranked_sums, sums)
    left = right - 1
    # Sentinels at both ends: the scan never steps past an infinite gap.
    ends = np.concatenate([[-np.inf], ranked_sums.astype(np.float64), [np.inf]])
    number = np.full(len(vectors), len(centroids))
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    at = np.arange(len(vectors))
    while len(at):
        below, above = sums[at] - ends[left[at] + 1], ends[right[at] + 1] - sums[at]
        bound = np.minimum(below, above) ** 2 / dims
        go = bound * MARGIN <= best[at]
        at, bound, down = at[go], bound[go], (below <= above)[go]
        place = np.where(down, left[at], right[at])
        left[at[down]] -= 1
        right[at[~down]] += 1
        apart = np.maximum(np.abs(width[at] - ranked_width[place]) - 1e-6, 0)
        near = (bound + apart**2) * MARGIN <= best[at]
        rows, place = at[near], place[near]
        distance = ((vectors[rows] - ranked[place]) ** 2).sum(1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (order[place] < number[rows]))
        best[rows[better]] = distance[better]
        number[rows[better]] = order[place[better]]
    return number, best


def integer_vectors(df: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component, for vectors of ``dims`` finite components."""
    values = F.col("embedding").cast("array<double>")
    usable = (F.size(values) == dims) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) * scale < LARGEST))
    whole = F.when(usable, F.transform(values, lambda x: F.floor(x * scale).cast("int")))
    return df.select("vec_id", whole.alias("vector")).where("vector is not null")


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the floored mean of the vectors nearest to each; those that no vector is nearest to stay."""
    count, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((count, dims), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            values = _matrix(batch, dims)
            number, _ = nearest_centroids(values, centroids)
            np.add.at(total, number, values)
            members += np.bincount(number, minlength=count)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(count), "members": members, "total": list(total)})

    partial = vectors.select("vector").mapInArrow(sums, "cluster bigint, members bigint, total array<bigint>")
    parts = partial.select("cluster", "members", F.posexplode("total").alias("component", "total"))
    rows = parts.groupBy("cluster", "component").agg(F.sum("members").alias("members"), F.sum("total").alias("total")).collect()
    new = centroids.copy()
    for row in rows:
        if row["members"]:
            new[row["cluster"], row["component"]] = row["total"] // row["members"]
    return new


def cluster_vectors(df: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Per vector: ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256``.

    ``df`` has the columns ``vec_id`` and ``embedding``; others are ignored.
    Vectors of ``dims`` finite components become integers floor(scale * x);
    null vectors, other lengths, null or non-finite components and components
    of 2**27 / scale or more have no row.  The first centroids are the vectors
    with the smallest SHA-256 of ``seed:vec_id`` (all of them if fewer than
    ``clusters``); rows without an id never start one.  Repeated rows each
    count.  Distances are squared and exact.

    Every round reads the stored vectors once; tasks return one sum for each
    centroid, so what reaches the driver depends on ``clusters`` and ``dims`` alone.
    """
    spark = df.sparkSession
    vectors = materialize(integer_vectors(df, dims, scale), "integer-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(draw, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if first else 0):
        centroids = moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest_centroids(_matrix(batch, dims), centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "cluster": number.astype(np.int32), "distance": distance})

    schema = "vec_id bigint, cluster int, distance bigint"
    if not first:
        vectors = vectors.limit(0)
    assigned = materialize(vectors.mapInArrow(assign, schema), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(i, total, sum(inertia.values()), digests[i]) for i, total in inertia.items()]
    report = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(report), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

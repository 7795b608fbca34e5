"""Near-duplicate embeddings by a pigeonhole join over blocks of rotated dimensions."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchscope.llm.links import roots
from matchscope.operators.components import components
from matchscope.session import materialize

TILE = 4096
BLOCKS = 4
SLACK = 1e-4  # covers single-precision rounding in the block search; the final check is in double precision


@functools.lru_cache(maxsize=8)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads every direction evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(0).standard_normal((dimensions, dimensions)))[0]


def candidates(a: np.ndarray, b: np.ndarray, budget: float) -> np.ndarray:
    """Which unit vectors of ``a`` and ``b`` are close in at least one block.

    The squared distance of two rotated vectors is the sum of their blocks'
    squared distances, so if it is within ``budget``, some block's is within
    that block's share of it.
    """
    close = np.zeros((len(a), len(b)), bool)
    for dims in np.array_split(np.arange(a.shape[1]), min(BLOCKS, a.shape[1])):
        x, y = np.ascontiguousarray(a[:, dims]), np.ascontiguousarray(b[:, dims])
        share = budget * len(dims) / a.shape[1] + SLACK
        product = x @ y.T
        product -= ((x * x).sum(1)[:, None] - share) / 2
        close |= product >= (y * y).sum(1) / 2
    return close


def linked_pairs(vectors: np.ndarray, split: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with a cosine of at least ``threshold``: within all rows if ``split`` is 0, else across it."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = (unit @ rotation(vectors.shape[1])).astype(np.float32)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in range(0, split or len(unit), 512):
        stop = min(start + 512, split or len(unit))
        first = split or start
        i, j = np.nonzero(candidates(turned[start:stop], turned[first:], 2 * (1 - threshold)))
        i, j = i + start, j + first
        i, j = i[i < j], j[i < j]
        for k in range(0, len(i), 100_000):
            x, y = i[k : k + 100_000], j[k : k + 100_000]
            true = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
            left.append(x[true])
            right.append(y[true])
    return np.concatenate(left), np.concatenate(right)


def near_vectors(df: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links`` (rows linked directly), ``component_id``, ``kept``.

    Vectors of the same length link at a cosine of at least ``threshold``.
    Null, zero and non-finite vectors, and rows without a ``vec_id``, link with
    nothing.  Equal vectors are compared once.  The others are dealt into tiles
    of about ``TILE`` vectors and every two tiles meet in one task, which
    returns link counts and a spanning forest, never the pairs; work therefore
    grows with the square of the number of different vectors.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = df.select("vec_id", F.when(usable, vector).alias("vector"))
    # Equal vectors share a digest; the smallest id tells apart what might collide.
    different = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    different = materialize(different.withColumn("digest", F.xxhash64("vector")), "vectors")
    tiles = max(1, -(-different.count() // TILE))
    tile = F.pmod("digest", F.lit(tiles)).cast("int")
    met = different.withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    met = met.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        node, digest, copies = (table[c].to_numpy() for c in ("node", "digest", "copies"))
        same = table["low"][0].as_py() == table["high"][0].as_py()
        split = 0 if same else int(np.searchsorted(table["tile"].to_numpy(), table["high"][0].as_py()))
        if not same and split in (0, len(node)):
            left = right = np.empty(0, np.int64)
        else:
            values = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
            left, right = linked_pairs(values, split, threshold)
        links = np.bincount(left, copies[right], len(node)) + np.bincount(right, copies[left], len(node))
        root = roots(left, right, len(node))
        any_ = np.flatnonzero(links)
        return pa.table({"node": node[any_], "digest": digest[any_], "links": links[any_].astype(np.int64), "other": node[root[any_]]})

    met = met.withColumn("dims", F.size("vector"))
    found = met.groupBy("dims", "low", "high").applyInArrow(join, "node bigint, digest bigint, links bigint, other bigint")
    found = materialize(found, "vector-links")
    groups = components(found.select("node", "other"))
    links = found.groupBy("node", "digest").agg(F.sum("links").alias("links"))
    placed = (
        different.join(links, ["node", "digest"], "left")
        .join(groups, "node", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(placed, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )

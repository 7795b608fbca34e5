"""Approximate nearest neighbours by a permutation index: how vectors rank common pivots tells how near they are."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchscope.session import materialize

SHARD = 4096
QUERY_BLOCK = 4096
PIVOTS = 256
PROBED = 128
RERANKED = 0.05
LEAST_RERANKED = 128


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T


class PermutationIndex:
    """The vectors of one shard, filed under the pivots they are ranked by.

    The shard's first ``PIVOTS`` vectors are its pivots.  ``postings[p]`` is
    the inverted file of pivot p: the place that p takes when pivots are
    ordered by nearness, for every vector in turn.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.pivots = vectors[:PIVOTS]
        places = np.argsort(self.nearest_pivots(vectors), axis=1).astype(np.int16)
        self.postings = np.ascontiguousarray(places.T)

    def nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(squared_distances(vectors, self.pivots), axis=1, kind="stable")

    def candidates(self, probed: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` vectors with the smallest footrule distance over a query's nearest pivots."""
        footrule = np.zeros(len(self.vectors), np.int32)
        for place, pivot in enumerate(probed):
            footrule += np.abs(self.postings[pivot] - np.int16(place))
        return np.argpartition(footrule, count - 1)[:count]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """Per query its nearest vectors found: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (Euclidean distance).

    Both inputs have the columns ``vec_id`` and ``embedding``; others are
    ignored.  Null, zero and non-finite vectors and rows without an id take no
    part, and only vectors of the same length are compared.  A query doesn't
    find rows with its own id.  Ties go to the smaller id.  An id that has
    several rows counts once, at its smallest distance.

    Equal vectors are indexed once, with the smallest ids that a result can
    hold, so copies neither crowd out other candidates nor fill a task.  The
    others are dealt by hash into shards of about ``SHARD`` vectors, each with
    an index of its own, so recall doesn't depend on the table's size.  Every
    block of queries meets every shard in one task, which reranks the
    ``RERANKED`` share with the smallest footrule distance by exact distance.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists(values, lambda x: x != 0)

    def usable_rows(df: DataFrame) -> DataFrame:
        return df.where(usable).select("vec_id", values.alias("vector")).withColumn("dims", F.size("vector"))

    copies = Window.partitionBy("vector").orderBy("vec_id")
    smallest = usable_rows(vectors).distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= neighbours + 1)
    different = smallest.groupBy("dims", "vector").agg(F.collect_list("vec_id").alias("ids")).withColumn("digest", F.xxhash64("vector"))
    different = materialize(different, "pivot-index")
    asked = materialize(usable_rows(queries).distinct(), "pivot-queries")
    shards, blocks = max(1, -(-different.count() // SHARD)), max(1, -(-asked.count() // QUERY_BLOCK))

    def every(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    filed = different.withColumn("shard", F.pmod("digest", F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    packed = asked.groupBy("dims", block.alias("block")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries")).withColumn("shard", every(shards))

    def search(filed: pa.Table, packed: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if filed.num_rows and packed.num_rows:
            filed = filed.sort_by("digest")
            ids = filed["ids"].to_pylist()
            index = PermutationIndex(filed["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
            asked = packed["queries"].combine_chunks().flatten()
            wanted = asked.field("vector").flatten().to_numpy().reshape(len(asked), -1)
            count = min(len(ids), max(LEAST_RERANKED, 4 * neighbours, int(RERANKED * len(ids))))
            for query_id, query, probed in zip(asked.field("vec_id").to_pylist(), wanted, index.nearest_pivots(wanted)[:, :PROBED], strict=True):
                rows = index.candidates(probed, count)
                exact = np.sqrt(((index.vectors[rows] - query) ** 2).sum(1))
                # One more than asked for, as the query itself may be among them.
                reach = np.sort(exact)[min(neighbours, count - 1)]
                near = [(score, i) for row, score in zip(rows, exact, strict=True) if score <= reach for i in ids[row] if i != query_id]
                for score, i in sorted(near)[:neighbours]:
                    found["query_id"].append(query_id)
                    found["vec_id"].append(i)
                    found["score"].append(score)
        return pa.table(found, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    keys = ["dims", "shard", "block"]
    found = filed.groupBy(*keys).cogroup(packed.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")

"""SimHash near-duplicates by a generalised pigeonhole search over bit partitions."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchscope.llm.batches import add_columns
from matchscope.llm.links import roots
from matchscope.operators.components import components
from matchscope.session import materialize

BITS = 64
HASH_SEED = 42
RUN_LIMIT = 4096
# One shuffled probe costs about as much as comparing this many pairs inside a task.
PROBE_COST = 100


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if it is set in over half of their hashes.

    Words are split at ASCII white space and only A-Z are lower-cased.  A text
    of fewer words is one shingle; a text of none has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    grams = (b" ".join(g) for g in zip(*(words[i:] for i in range(shingle)), strict=False)) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, count, 65_536):
        ones += np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, text: str = "text", shingle: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint``, the signed 64-bit SimHash of each whole text."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())]

    return add_columns(df, text, "fingerprint bigint", compute, keep)


def bit_statistics(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are and, for each two bits, in how many both are set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            count += len(bits)
        at = np.arange(BITS * BITS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.append(both.ravel(), count).astype(np.int64))], names=["at", "n"])

    sums = nodes.select("fingerprint").mapInArrow(run, "at bigint, n bigint")
    rows = dict(sums.groupBy("at").agg(F.sum("n")).collect())
    values = np.array([rows.get(i, 0) for i in range(BITS * BITS + 1)], float)
    return int(values[-1]), values[:-1].reshape(BITS, BITS)


def group_bits(count: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups, each next bit being the one that correlates most with its group."""
    rate = both.diagonal() / max(count, 1)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-9))
    related = np.abs((both / max(count, 1) - np.outer(rate, rate)) / np.outer(spread, spread))
    left, groups = set(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [max(left, key=lambda b: (related[b, sorted(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def plan_partitions(count: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups and the distance to search within each, for the least estimated work.

    If two fingerprints differ in at most ``distance`` bits and the groups'
    thresholds sum to ``distance - groups + 1``, some group differs within its
    own threshold.  For every number of groups, dynamic programming deals out
    the thresholds by each group's estimated number of candidate pairs (from
    how often its bits are set) and of probes; -1 leaves a group unsearched.
    """
    rate = both.diagonal() / max(count, 1)
    differ = 2 * rate * (1 - rate)
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for parts in range(1, distance + 2):
        groups = group_bits(count, both, parts)
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            chance = np.ones(1)  # of each number of differing bits in the group
            for bit in group:
                chance = np.convolve(chance, [1 - differ[bit], differ[bit]])
            costs = {-1: 0.0}
            for t in range(distance + 1):
                probes = sum(math.comb(len(group), d) for d in range(t + 1)) / (2 if t else 1)
                costs[t] = count * probes * PROBE_COST + count * count / 2 * chance[: t + 1].sum() * probes
            longer: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, chosen) in plans.items():
                for t, extra in costs.items():
                    if cost + extra < longer.get(total + t, (math.inf,))[0]:
                        longer[total + t] = (cost + extra, [*chosen, t])
            plans = longer
        cost, thresholds = plans[distance - parts + 1]
        if cost < best[0]:
            best = (cost, list(zip(groups, thresholds, strict=True)))
    return [(group, t) for group, t in best[1] if t >= 0]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def probes(nodes: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """Rows ``(bucket, fingerprint)``: two fingerprints within a group's threshold share one of its buckets.

    Each fingerprint enters its own bucket and those that it reaches by raising
    its masked value with up to the threshold's number of flips; of two values
    the lower one raises.
    """
    found = []
    for number, (group, threshold) in enumerate(plan):
        masked = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in group))))
        flips = [_signed(sum(1 << b for b in f)) for d in range(threshold + 1) for f in itertools.combinations(group, d)]
        rows = nodes.select("fingerprint", masked.alias("own"), F.explode(F.array(*map(F.lit, flips))).alias("flip"))
        value = F.col("own").bitwiseXOR(F.col("flip"))
        found.append(rows.where(value >= F.col("own")).select(F.xxhash64(F.lit(number), value).alias("bucket"), "fingerprint"))
    keyed = found[0]
    for more in found[1:]:
        keyed = keyed.union(more)
    return keyed


def split_large(keyed: DataFrame) -> DataFrame:
    """Deal buckets of over ``RUN_LIMIT`` rows into blocks and give every two blocks a bucket of their own."""
    sizes = keyed.groupBy("bucket").count().where(F.col("count") > RUN_LIMIT)
    blocks = sizes.select("bucket", F.ceil(F.col("count") / RUN_LIMIT).cast("int").alias("blocks"))
    dealt = keyed.join(blocks, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    met = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return met.select(F.when(F.col("blocks") > 1, pair).otherwise(F.col("bucket")).alias("bucket"), "fingerprint")


def _near(buckets: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest, as pairs of positions, of the close fingerprints that share a bucket; rows are sorted by bucket."""
    none = np.empty(0, np.int64)
    left, right, step = [none], [none], 1
    at = np.flatnonzero(buckets[:-1] == buckets[1:])
    while len(at):
        close = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        left.append(close)
        right.append(close + step)
        if sum(map(len, left)) > 1_000_000:
            root = roots(np.concatenate(left), np.concatenate(right), len(prints))
            left = [np.flatnonzero(root != np.arange(len(root)))]
            right = [root[left[0]]]
        step += 1
        at = at[: np.searchsorted(at, len(prints) - step)]
        at = at[buckets[at] == buckets[at + step]]
    root = roots(np.concatenate(left), np.concatenate(right), len(prints))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def close_fingerprints(nodes: DataFrame, distance: int) -> DataFrame:
    """Links ``(node, other)`` that join all fingerprints within ``distance`` bits of each other into the same components."""
    count, both = bit_statistics(nodes)
    keyed = split_large(probes(nodes, plan_partitions(count, both, distance)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(to: int) -> pa.RecordBatch:
            a, b = _near(buckets[:to], prints[:to], distance)
            return pa.RecordBatch.from_arrays([pa.array(prints[a].view(np.int64)), pa.array(prints[b].view(np.int64))], names=["node", "other"])

        buckets, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            buckets, prints = np.append(buckets, new[0]), np.append(prints, new[1].view(np.uint64))
            if len(buckets):
                last = int(np.searchsorted(buckets, buckets[-1]))  # this bucket may go on in the next batch
                yield linked(last)
                buckets, prints = buckets[last:], prints[last:]
        yield linked(len(buckets))

    return keyed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "node bigint, other bigint")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Per document its ``fingerprint``, ``component_id`` and ``first_fingerprint``.

    ``component_id`` is the smallest ``doc_id`` reachable over close
    fingerprints, and ``first_fingerprint`` the smallest fingerprint that a text
    of this id has there: together they name one text of the group, also where
    texts of several groups share an id.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    null, empty and blank texts have fingerprint 0 and link like others.  Copies
    share one fingerprint and are searched for once.  Rows that repeat a
    ``doc_id`` all stay; a null ``doc_id`` never names a component unless
    nothing else does.
    """
    printed = materialize(fingerprints(documents, shingle=shingle, keep=["doc_id"]), "fingerprints")
    nodes = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = components(close_fingerprints(nodes, distance))
    grouped = nodes.join(found, nodes.fingerprint == found.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    # Null ids come last, as they name a group only if nothing else does.
    named = F.min(F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "fingerprint"))
    first = grouped.groupBy("component").agg(named.alias("first"))
    placed = grouped.join(first, "component").select(
        grouped.fingerprint, F.col("first.first_id").alias("component_id"), F.col("first.fingerprint").alias("first_fingerprint")
    )
    return printed.join(placed, "fingerprint").select("doc_id", "fingerprint", "component_id", "first_fingerprint")


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Per document its fingerprint as 16 lower-case hexadecimal digits, and its group's ``component_id``."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return near_duplicates(documents, shingle, distance).select("doc_id", digits, "component_id")

"""The prefix trie of a conversation corpus: which openings conversations share, and how many text bytes sharing saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchscope.session import materialize

SHARD_TURNS = 50_000

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]

# A node that lies in several shards is known by its first one (``start``) and its depth.
PARTIAL = (
    "shard int, depth bigint, start int, parent_start int, conv_id bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, ends_sha256 string"
)


class TernaryTree:
    """A ternary search tree over sequences of turn ids; every tree node stands for one prefix.

    ``low`` and ``high`` lead to siblings with smaller and larger turn ids,
    ``down`` to the turns that follow.  Node 0 is the empty prefix.
    """

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.down = [-1], [0], [0], [0]
        self.parent, self.depth, self.bytes = [-1], [0], [0]

    def insert(self, turns: list[int], sizes: list[int]) -> list[int]:
        """Add a sequence; returns its nodes from the root to its end."""
        path = [0]
        for turn, size in zip(turns, sizes, strict=True):
            above = path[-1]
            links, at = self.down, above
            while (node := links[at]) and self.turn[node] != turn:
                links, at = (self.low if turn < self.turn[node] else self.high), node
            if not node:
                node = links[at] = len(self.turn)
                self.turn.append(turn)
                for link in (self.low, self.high, self.down):
                    link.append(0)
                self.parent.append(above)
                self.depth.append(self.depth[above] + 1)
                self.bytes.append(size)
            path.append(node)
        return path


def median_order(count: int) -> Iterator[int]:
    """0 to count - 1, the middle first, then the middles of both halves and so on."""
    spans = [(0, count)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def shard_nodes(rows: list[tuple[tuple[int, ...], int, list[int]]], shard: int, shared: list[int], within: list[int]) -> dict[str, list]:
    """The trie nodes of one range shard: ``rows`` of (turn ids, conversation, turn sizes) in order.

    ``shared[i]`` is how many leading turns the first conversation of shard i
    has in common with the last one of the shard before (-1: none before, not
    even the root), ``within[i]`` with the last one of its own shard.  Sums are made so that those of all shards add up: a node's
    own bytes and its place among children count in the first shard that has
    it, its being a leaf in the last.
    """
    before, after = shared[shard], shared[shard + 1]
    members: dict[tuple[int, ...], list[int]] = {}
    sizes = {}
    for turns, conversation, lengths in rows:
        members.setdefault(turns, []).append(conversation)
        sizes[turns] = lengths
    different = list(members)
    tree, ends, paths = TernaryTree(), {}, {}
    for i in median_order(len(different)):
        path = tree.insert(different[i], sizes[different[i]])
        ends[path[-1]] = members[different[i]]
        if i in (0, len(different) - 1):
            paths[i] = path
    known, continued = set(paths[0][: before + 1]), set(paths[len(different) - 1][: after + 1])

    count = len(tree.turn)
    convs, smallest = [0] * count, [None] * count
    children, leaves, saved, childless = [0] * count, [0] * count, [0] * count, [True] * count
    for node in range(count - 1, -1, -1):  # prefixes are made before what follows them
        above, own = tree.parent[node], ends.get(node, [])
        convs[node] += len(own)
        smallest[node] = min((x for x in (smallest[node], *own[:1]) if x is not None))
        leaves[node] += childless[node] and node not in continued
        saved[node] += (convs[node] - (node not in known)) * tree.bytes[node]
        if node:
            convs[above] += convs[node]
            smallest[above] = smallest[node] if smallest[above] is None else min(smallest[above], smallest[node])
            children[above] += node not in known
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            childless[above] = False

    def start(node: int) -> int | None:
        if node not in known:
            return shard if node in continued else None
        first = shard - 1
        while min(shared[first], within[first]) >= tree.depth[node]:
            first -= 1
        return first

    starts = {node: start(node) for node in known | continued}
    texts = [",".join(map(str, ends.get(node, []))) for node in range(count)]
    own = [node not in starts for node in range(count)]
    return {
        "shard": [shard] * count,
        "depth": tree.depth,
        "start": [starts.get(node) for node in range(count)],
        "parent_start": [starts.get(above) for above in tree.parent],
        "conv_id": smallest,
        "parent_conv_id": [smallest[above] if above >= 0 and own[above] else None for above in tree.parent],
        "n_convs": convs,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "ends": [None if alone or not text else text for alone, text in zip(own, texts, strict=True)],
        "ends_sha256": [hashlib.sha256(text.encode()).hexdigest() if alone else None for alone, text in zip(own, texts, strict=True)],
    }


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ``ends``, whose parts arrive in order; one part is held at a time."""
    key = digest = None
    for batch in batches:
        done = []
        for start, depth, ends in zip(*(batch.column(c).to_pylist() for c in ("start", "depth", "ends")), strict=True):
            if (start, depth) == key:
                digest.update(f",{ends}".encode())
            else:
                done += [(*key, digest.hexdigest())] if key else []
                key, digest = (start, depth), hashlib.sha256(ends.encode())
        yield _digest_rows(done)
    yield _digest_rows([(*key, digest.hexdigest())] if key else [])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    start, depth, digest = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(start, pa.int32()), pa.array(depth, pa.int64()), pa.array(digest, pa.string())], ["start", "depth", "ends_sha256"])


def coded_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its turns in order: ``conv_id``, ``turns`` (dictionary ids) and ``sizes`` (UTF-8 bytes of their texts).

    Only digests of roles and texts are shuffled, and the dictionary gives
    every different one a number.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    said = turns.where("conv_id is not null").select("conv_id", "turn", F.unhex(content).alias("content"), F.octet_length(text).alias("size"))
    said = materialize(said, "conversation-turns")
    dictionary = materialize(said.select("content").distinct().select("content", F.monotonically_increasing_id().alias("id")), "turn-dictionary")
    ordered = F.array_sort(F.collect_list(F.struct("turn", "id", "size")))
    coded = said.join(dictionary, "content").groupBy("conv_id").agg(ordered.alias("said"))
    coded = coded.select("conv_id", F.col("said.id").alias("turns"), F.col("said.size").alias("sizes"))
    if conversations is None:
        return coded
    silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(said, "conv_id", "left_anti")
    return coded.union(silent.select("conv_id", F.array().cast("array<bigint>"), F.array().cast("array<int>")))


def common_turns(a: str, b: str) -> F.Column:
    """How many leading turns two columns of turn ids have in common."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.size(a))


def shard_edges(sharded: DataFrame) -> tuple[dict[int, int], list[int], list[int]]:
    """Numbers for the shards that hold rows, and how many leading turns meet at and between their edges.

    See ``shard_nodes``.  A few integers a shard reach the driver, never a conversation.
    """
    ends = sharded.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    ends = ends.withColumn("before", F.lag("last").over(Window.orderBy("shard")))
    shared = F.when(F.col("before").isNull(), -1).otherwise(common_turns("first", "before"))
    rows = ends.select("shard", shared.alias("shared"), common_turns("first", "last").alias("within")).orderBy("shard").collect()
    return {row["shard"]: i for i, row in enumerate(rows)}, [*(row["shared"] for row in rows), -1], [row["within"] for row in rows]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (depth 0) to whole conversations.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` may name further ``conv_id`` without turns.  Turns are
    ordered by ``turn``, null first; those with the same number in a fixed
    order, repeated rows each.  Null roles and texts are empty; rows without a
    ``conv_id`` belong to no conversation and are left out.  Without
    conversations there are no nodes.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members: conversations that begin so), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (text bytes
    that storing every node of the subtree once saves), ``ends_sha256`` (digest
    of the ids, ascending, of the conversations that end here).

    Conversations are dealt by range into shards, so equal openings lie side by
    side; each shard builds a ternary search tree, and only the nodes that
    reach across a shard's edge are merged.  A frequent conversation may fill
    many shards.  One conversation's turn ids are held at once, 12 bytes a turn.
    """
    coded = materialize(coded_conversations(turns, conversations), "coded-conversations")
    total = coded.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranged = coded.repartitionByRange(max(1, -(-total // SHARD_TURNS)), "turns", "conv_id")
    sharded = materialize(ranged.withColumn("shard", F.spark_partition_id()), "ranged-conversations")
    numbers, shared, within = shard_edges(sharded)

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        columns = (table[c].to_pylist() for c in ("turns", "conv_id", "sizes"))
        rows = sorted((tuple(t), c, s) for t, c, s in zip(*columns, strict=True))
        return pa.table(shard_nodes(rows, numbers[key[0].as_py()], shared, within), schema)

    kinds = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, PARTIAL.split(", "))])
    nodes = materialize(sharded.groupBy("shard").applyInArrow(build, PARTIAL), "trie-nodes")

    edge = nodes.where("start is not null")
    parts = edge.where("ends is not null").select("start", "depth", "shard", "ends")
    parts = parts.repartition("start", "depth").sortWithinPartitions("start", "depth", "shard").select("start", "depth", "ends")
    digests = parts.mapInArrow(joined_digests, "start int, depth bigint, ends_sha256 string")
    sums = [F.min("parent_start").alias("parent_start"), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in COUNTS)]
    merged = edge.groupBy("start", "depth").agg(*sums).join(digests, ["start", "depth"], "left")
    merged = materialize(merged.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"]), "trie-edges")

    # What stands below an edge node looks its parent up within the shard, so the root's many children don't meet.
    smallest = merged.select("start", "depth", F.col("conv_id").alias("above"))
    parents = edge.select("shard", "start", "depth").join(smallest, ["start", "depth"])
    parents = parents.select("shard", F.col("start").alias("parent_start"), (F.col("depth") + 1).alias("depth"), "above")
    inner = nodes.where("start is null")
    below = inner.where("parent_start is not null").join(parents, ["shard", "parent_start", "depth"]).withColumn("parent_conv_id", F.col("above"))
    top = smallest.select(F.col("start").alias("parent_start"), (F.col("depth") + 1).alias("depth"), F.col("above").alias("parent_conv_id"))
    across = merged.join(top, ["parent_start", "depth"], "left")
    result = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    return inner.where("parent_start is null").select(result).union(below.select(result)).union(across.select(result))

"""Token-id files: concatenated ids with Elias-Fano coded document boundaries.

A store is a Parquet folder.  Each row is a block of consecutive documents: the
ids of all of them in one array, and where each document ends as an Elias-Fano
code, which takes about two bits more than the logarithm of the mean length per
document.  A block also names its shard (one per writing task, in key order)
and the ids before it in that shard, so positions in the whole store need only
the shards' totals.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchscope.llm.batches import chunks

BLOCK_IDS = 1 << 20
SAMPLE_EVERY = 256
# Words are quickly put together again from their parts, which alone need the tokenizer.
CACHED_WORDS = 400_000
CACHED_PARTS = 1_500_000
# Marks a text's first word, the only one without a space before it; no valid text holds this character.
FIRST = "\ud800"

STORE_SCHEMA = (
    "shard int, block int, start_in_shard bigint, n_ids bigint, doc_ids array<bigint>, "
    "id_width int, ids binary, low_width int, low binary, high binary, samples binary"
)


class EliasFano:
    """A non-decreasing sequence of integers: low bits packed, high bits in unary, and a sampled select index."""

    def __init__(self, count: int, low_width: int, low: bytes, high: bytes, samples: bytes) -> None:
        self.count, self.low_width = count, low_width
        self.low = np.frombuffer(low, np.uint8)
        self.high = np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        count = len(values)
        width = max(0, int(values[-1] // count).bit_length() - 1) if count else 0
        ones = (values >> width) + np.arange(count)
        unary = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        unary[ones] = 1
        bits = (values[:, None] >> np.arange(width)) & 1
        low, high = np.packbits(bits.astype(np.uint8).ravel()), np.packbits(unary)
        return cls(count, width, low.tobytes(), high.tobytes(), ones[::SAMPLE_EVERY].astype("<u4").tobytes())

    def __getitem__(self, index: int) -> int:
        """One value, without unpacking the rest: select the index-th one bit from the nearest sample on."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        at, left = int(self.samples[index // SAMPLE_EVERY]), index % SAMPLE_EVERY
        byte = at // 8
        while True:  # the sampled one bit itself is number 0
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 64]))
            ones = ones[ones >= at - 8 * byte]
            if left < len(ones):
                break
            left -= len(ones)
            byte += 64
            at = 8 * byte
        high = 8 * byte + int(ones[left]) - index
        first = index * self.low_width
        bits = np.unpackbits(self.low[first // 8 : (first + self.low_width + 7) // 8])[first % 8 :][: self.low_width]
        return (high << self.low_width) + int(bits.astype(np.int64) @ (1 << np.arange(self.low_width)))

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high))[: self.count]
        bits = np.unpackbits(self.low)[: self.count * self.low_width].reshape(self.count, self.low_width)
        return ((ones - np.arange(self.count)) << self.low_width) + bits.astype(np.int64) @ (1 << np.arange(self.low_width))


class WordCachedTokenizer:
    """Encode texts with a tokenizer file, asking the tokenizer only for words not met before.

    A byte-level BPE never merges across the places where a visible character
    meets white space, nor from a letter or digit into punctuation, so the ids
    of a text are those of its parts in order.
    """

    _inside_space = re.compile(r"\s ")
    _after_word = re.compile(r"(?<=\S) ")
    _parts = re.compile(r"(?<=[0-9A-Za-zÀ-ÖØ-öø-ÿ])(?=[.,;:!?#$%&*|)\n])")

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        words = self._after_word.split(text) if self._inside_space.search(text) else text.split(" ")
        words[0] = FIRST + words[0]
        return words

    def _learn(self, words: set[str]) -> None:
        new = list(words)
        cut = [self._parts.split(w[1:] if w[:1] == FIRST else " " + w) for w in new]
        unknown = list({p for parts in cut for p in parts if p and p not in self.parts})
        for i in range(0, len(unknown), 10_000):
            batch = unknown[i : i + 10_000]
            coded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self.parts.update((p, np.array(c.ids, "<u4").tobytes()) for p, c in zip(batch, coded, strict=True))
        self.words.update((w, b"".join([self.parts[p] for p in parts if p])) for w, parts in zip(new, cut, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) > CACHED_WORDS:
            self.words = {}
        if len(self.parts) > CACHED_PARTS:
            self.parts = {}
        split = [self._split(t) for t in texts]
        self._learn({w for words in split for w in words if w not in self.words})
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=2)
def load_tokenizer(tokenizer_file: str) -> WordCachedTokenizer:
    """The tokenizer of a file, kept with the words it has met for the life of the process."""
    return WordCachedTokenizer(tokenizer_file)


def _block(shard: int, block: int, start: int, doc_ids: list[int | None], ids: list[bytes]) -> dict:
    joined = np.frombuffer(b"".join(ids), "<u4")
    ends = EliasFano.encode(np.cumsum([len(i) // 4 for i in ids]))
    width = 2 if not len(joined) or joined.max() < 1 << 16 else 4
    return {
        "shard": shard, "block": block, "start_in_shard": start, "n_ids": len(joined), "doc_ids": doc_ids,
        "id_width": width, "ids": joined.astype(f"<u{width}").tobytes(),
        "low_width": ends.low_width, "low": ends.low.tobytes(), "high": ends.high.tobytes(), "samples": ends.samples.tobytes(),
    }


def write_store(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the token ids of all texts to ``path`` in ascending ``doc_id`` order (null first).

    ``end_id`` closes every document; null and empty texts hold it alone.  Rows
    that repeat a ``doc_id`` all stay, ordered by their texts' hashes.  A text
    must fit in one task's memory, as it must in a Spark row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        tokenizer, end = load_tokenizer(tokenizer_file), np.array([end_id], "<u4").tobytes()
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_block(shard, block, start, doc_ids, ids)], schema=arrow)

        for batch in batches:
            for part in chunks(batch, "text"):
                doc_ids += part.column(0).to_pylist()
                coded = [i + end for i in tokenizer.encode([t or "" for t in part.column(1).to_pylist()])]
                ids += coded
                size += sum(map(len, coded)) // 4
                if size >= BLOCK_IDS:
                    yield flush()
                    block, start, size = block + 1, start + size, 0
                    doc_ids, ids = [], []
        if ids:
            yield flush()

    arrow = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("start_in_shard", pa.int64()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("id_width", pa.int32()), ("ids", pa.binary()),
        ("low_width", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary()),
    ])
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(run, STORE_SCHEMA).write.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``token_ids``, ``n_tokens``.

    ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    # One row per writing task, so the running total stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    placed = blocks.join(F.broadcast(starts), "shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)}
                doc_ids = row["doc_ids"].values
                coded = EliasFano(len(doc_ids), *(row[k].as_py() for k in ("low_width", "low", "high", "samples")))
                ends = coded.values()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"].as_py(), f"<u{row['id_width'].as_py()}")
                first = row["shard_start"].as_py() + row["start_in_shard"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids,
                        pa.array(first + starts),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                        pa.array(ends - starts),
                    ],
                    names=["doc_id", "start", "token_ids", "n_tokens"],
                )

    return placed.mapInArrow(run, "doc_id bigint, start bigint, token_ids binary, n_tokens bigint")


def stored_documents(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write the texts to a store at ``path`` and report from its files each document's place, length and checksum."""
    write_store(documents, path, tokenizer_file, end_id)
    stored = read_store(documents.sparkSession, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


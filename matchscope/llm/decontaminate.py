"""Find benchmark passages in a corpus with suffix arrays over shards of its words."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchscope.llm.batches import chunks
from matchscope.session import materialize

WINDOW = 10
BENCHMARK_BYTES = 16 << 20

# Bytes of lower-cased UTF-8 text that belong to words: digits, a-z and everything beyond ASCII.
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")
_LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

RESULT = "n_words bigint, n_hit bigint, item_ids array<bigint>, hit_spans array<struct<start: int, end: int>>"


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(max(count - 1, 0), base, np.uint64)), dtype=np.uint64)[:count]


def word_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as 32-bit hashes with a 0 after each text, and where each text ends among them.

    A word is a run of digits, letters a-z (A-Z count as these) and characters
    beyond ASCII.  Words are hashed all at once from running polynomial sums.
    """
    encoded = [t.encode().lower() for t in texts]
    data = np.frombuffer(b"".join(e + b"\n" for e in encoded), np.uint8)
    inside = np.concatenate([[False], _WORD_BYTE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), dtype=np.uint64))
    hashes = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts]
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = np.maximum(hashes >> np.uint64(32), np.uint64(1)).astype(np.uint32)
    text_ends = np.cumsum([len(e) + 1 for e in encoded]) - 1
    counts = np.searchsorted(starts, text_ends)
    return np.insert(codes, counts, 0), counts + np.arange(len(texts))


def words_of(text: str) -> list[str]:
    """A text's words themselves, in order."""
    return _WORD.findall(text.translate(_LOWER))


def suffix_array(codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of at least their first ``depth`` words, and the first two words of each in that order.

    Ranks by two words give ranks by four, eight and so on; only suffixes that
    are still equal are sorted again.
    """
    pairs = codes.astype(np.uint64) << np.uint64(32)
    pairs[:-1] |= codes[1:]
    order = np.argsort(pairs)
    pairs = pairs[order]
    at, known = np.arange(len(codes)), 2
    first = np.append(True, pairs[1:] != pairs[:-1])[: len(codes)]
    rank = np.zeros(len(codes) + 1, np.int64)  # of the suffix after the last, 0
    rank[order] = np.maximum.accumulate(np.where(first, at, 0)) + 1
    while known < depth:
        equal = np.flatnonzero(~first | ~np.append(first[1:], True))
        if not len(equal):
            break
        suffixes = order[equal]
        key = (rank[suffixes] << 32) | rank[np.minimum(suffixes + known, len(codes))]
        by_key = np.argsort(key)
        key, suffixes = key[by_key], suffixes[by_key]
        order[equal] = suffixes
        first[equal] = np.append(True, key[1:] != key[:-1])
        rank[suffixes] = np.maximum.accumulate(np.where(first[equal], equal, 0)) + 1
        known *= 2
    return order, pairs


class Passages:
    """The windows of benchmark items, ready to be searched for in a suffix array."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int) -> None:
        self.window = window
        codes, ends = word_codes([text or "" for _, text in items])
        windows: dict[bytes, set[int]] = {}
        for item, (start, end) in enumerate(zip(np.append(0, ends + 1), ends)):
            size = min(window, end - start)
            for i in range(start, end - size + 1 if size else start):
                windows.setdefault(codes[i : i + size].tobytes(), set()).add(item)
        self.ids = [item_id for item_id, _ in items]
        # Short codes tell single words apart only nearly, so these are compared themselves.
        self.words = {i: words_of(items[i][1])[0] for i in np.flatnonzero(np.diff(ends, prepend=-1) == 2).tolist()}
        self.items = [sorted(found) for found in windows.values()]
        self.sizes = np.array([len(w) // 4 for w in windows], np.int64)
        self.codes = np.zeros((len(windows), window), np.int64)
        for row, code in zip(self.codes, windows, strict=True):
            row[: len(code) // 4] = np.frombuffer(code, np.uint32)
        first, second = self.codes[:, 0].astype(np.uint64) << np.uint64(32), self.codes[:, 1 % window].astype(np.uint64)
        alone = self.sizes == 1
        self.low = np.where(alone, first, first | second)
        self.high = np.where(alone, first | np.uint64(0xFFFFFFFF), self.low)

    def find(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each window that occurs in ``codes`` with all the places where it starts."""
        order, pairs = suffix_array(codes, self.window)
        low, high = np.searchsorted(pairs, self.low), np.searchsorted(pairs, self.high, side="right")
        live = np.flatnonzero(low < high)
        padded = np.concatenate([codes, np.zeros(self.window, codes.dtype)]).astype(np.int64)
        bounds = [self._bisect(padded, order, live, low[live], high[live], after) for after in (False, True)]
        for query, start, stop in zip(live, *bounds, strict=True):
            if start < stop:
                yield query, order[start:stop]

    def _bisect(self, codes: np.ndarray, order: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
        """The first suffix not below each query's window, or the first above it."""
        low, high = low.copy(), high.copy()
        wanted, within = self.codes[queries], np.arange(self.window) < self.sizes[queries][:, None]
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            differ = np.where(within[open_], codes[order[middle][:, None] + np.arange(self.window)] - wanted[open_], 0)
            sign = differ[np.arange(len(open_)), (differ != 0).argmax(axis=1)]
            right = sign <= 0 if after else sign < 0
            low[open_] = np.where(right, middle + 1, low[open_])
            high[open_] = np.where(right, high[open_], middle)
        return low


def _search(texts: list[str], passages: Passages, before: list[list[dict]], named: list[list[int]]) -> list[dict]:
    """Results of ``find_passages`` for one shard of documents, added to what earlier passes found in them."""
    codes, ends = word_codes(texts)
    starts = np.append(0, ends[:-1] + 1)
    cover = np.zeros(len(codes) + 1, np.int64)
    for start, spans in zip(starts, before, strict=True):
        for span in spans:
            cover[start + span["start"]] += 1
            cover[start + span["end"]] -= 1
    found = [set(ids) for ids in named]
    words = functools.lru_cache(maxsize=64)(lambda document: words_of(texts[document]))

    def certain(window: int, places: np.ndarray) -> Iterator[tuple[list[int], np.ndarray]]:
        """The items of a window with the places where it really occurs."""
        items = passages.items[window]
        if passages.sizes[window] > 1:
            yield items, places
            return
        places = np.sort(places)
        documents = np.searchsorted(ends, places)
        there = np.array([words(d)[p - starts[d]] for d, p in zip(documents.tolist(), places.tolist(), strict=True)])
        for item in items:
            yield [item], places[there == passages.words[item]]

    for window, everywhere in passages.find(codes):
        for items, places in certain(window, everywhere):
            np.add.at(cover, places, 1)
            np.add.at(cover, places + passages.sizes[window], -1)
            ids = {passages.ids[i] for i in items} - {None}
            for document in np.unique(np.searchsorted(ends, places)):
                found[document] |= ids
    hit = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
    edges = np.flatnonzero(hit[1:] != hit[:-1])
    first, last = edges[::2], edges[1::2]
    results = []
    for k, (start, end) in enumerate(zip(starts, ends, strict=True)):
        a, b = np.searchsorted(first, [start, end])
        spans = [{"start": int(x - start), "end": int(y - start)} for x, y in zip(first[a:b], last[a:b], strict=True)]
        hits = sum(s["end"] - s["start"] for s in spans)
        results.append({"n_words": int(end - start), "n_hit": hits, "item_ids": sorted(found[k]), "hit_spans": spans})
    return results


def find_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: list[str] | None = None, block_bytes: int = BENCHMARK_BYTES
) -> DataFrame:
    """Add where documents repeat ``window`` consecutive words of a benchmark item.

    ``n_words``; ``n_hit``, the words inside any repeated window; ``item_ids``
    of the items concerned, ascending; and ``hit_spans``, the longest verbatim
    matches as word positions.  An item of fewer words is one window; one
    without words matches nothing.  Null texts have no words, and an item
    without an id marks words but isn't named.

    Every task sorts the suffixes of one shard of documents after another and
    looks up all benchmark windows in each.  The benchmark is sent to the tasks
    in blocks of about ``block_bytes``, one pass over the documents each.
    """
    fields = StructType.fromDDL(RESULT)
    taken = {name.lower() for name in fields.names}
    kept = [c for c in (documents.columns if keep is None else keep) if c.lower() not in taken]
    df = documents.select(*dict.fromkeys([*kept, "text"]))
    inputs = StructType([df.schema[c] for c in df.columns])
    schema = StructType([*inputs.fields, *fields.fields])
    items = benchmark.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes

    def search(passages: object) -> object:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, "text"):
                    columns = {name: part.column(i) for i, name in enumerate(part.schema.names)}
                    texts = [t or "" for t in columns["text"].to_pylist()]
                    before = [columns[c].to_pylist() if c in columns else [[] for _ in texts] for c in ("hit_spans", "item_ids")]
                    found = _search(texts, passages.value, *before)
                    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
                    new = [pa.array([f[n] for f in found], kind) for n, kind in zip(fields.names, kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays([*(columns[c] for c in inputs.names), *new], names=schema.names)

        return run

    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        passages = documents.sparkSession.sparkContext.broadcast(Passages([tuple(r) for r in rows], window))
        df = df.mapInArrow(search(passages), schema)
        if block < blocks - 1:
            df = materialize(df, "passages")
    return df.select(*kept, *fields.names)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document how many words repeat benchmark passages and a digest of the items they come from."""
    found = find_passages(documents, benchmark, keep=["doc_id"])
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "hit_spans",
    )

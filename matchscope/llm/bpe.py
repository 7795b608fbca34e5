"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import functools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchscope.llm.batches import add_columns

# How the rank files' vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_CHARS = 100_000

# No match of the split pattern spans a visible character followed by white space.
_BOUNDARY = re.compile(r"[!-~][ \n]")

# The pattern steps back through white space character by character, which a very long run doesn't survive.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@functools.lru_cache(maxsize=4)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file (one base64 token and its rank a line), kept for the life of the process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where the split pattern always ends a match, so pieces encode as the whole does."""
    start = 0
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        yield text[start : cut.start() + 1]
        start = cut.start() + 1
    yield text[start:]


def encode_text(rank_file: str, text: str | None) -> bytes:
    """Token ids of a text as little-endian unsigned 32-bit integers."""
    text, ids, start = text or "", array("I"), 0
    encoding = load_encoding(rank_file)
    for run in _LONG_SPACE.finditer(text):
        for piece in pieces(text[start : run.start()]):
            ids.extend(encoding.encode_ordinary(piece))
        # One match of the split pattern: the run without its last character, which goes with what follows.
        start = run.end() - (run.end() < len(text))
        ids.extend(load_encoding(rank_file, r"(?s:.+)").encode_ordinary(text[run.start() : start]))
    for piece in pieces(text[start:]):
        ids.extend(encoding.encode_ordinary(piece))
    return np.asarray(ids, dtype="<u4").tobytes()


def encode(df: DataFrame, rank_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (binary: little-endian unsigned 32-bit ids) and ``n_tokens``.

    Every row is encoded whole and on its own, however long its words or its
    white space; null and empty texts have no tokens.  Strings that look like special tokens are ordinary text.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids = [encode_text(rank_file, t.as_py()) for t in texts]
        return [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]

    return add_columns(df, text, "token_ids binary, n_tokens bigint", compute, keep)


def decode(df: DataFrame, rank_file: str, token_ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``: the raw bytes of the ids, which need not be valid UTF-8 for part of a text.

    Null ids decode to null.
    """

    def compute(ids: pa.Array) -> list[pa.Array]:
        encoding = load_encoding(rank_file)
        rows = (i.as_py() for i in ids)
        return [pa.array([None if i is None else encoding.decode_bytes(np.frombuffer(i, "<u4").tolist()) for i in rows], pa.binary())]

    return add_columns(df, token_ids, "decoded binary", compute, keep)


def round_trip_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Per document its token count and SHA-256 digests of its ids and of the bytes they decode to."""
    coded = decode(encode(documents, rank_file, keep=["doc_id"]), rank_file)
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

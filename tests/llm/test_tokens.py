"""Token ids against the tokenizers' own results, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from matchscope.llm import bpe, token_store


def _digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_round_trip_digests(odd_documents, tokenizers):
    ranks = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    encoding = bpe.load_encoding(ranks)
    want = Counter()
    for row in odd_documents.collect():
        ids = encoding.encode_ordinary(row["text"] or "")
        want[row["doc_id"], len(ids), _digest(np.array(ids, "<u4").tobytes()), _digest((row["text"] or "").encode())] += 1
    assert Counter(map(tuple, bpe.round_trip_digests(odd_documents, ranks).collect())) == want


@settings(max_examples=50, deadline=None)
@given(st.text(st.sampled_from("ab1 ,'\nsé漢"), max_size=300))
def test_pieces_encode_like_the_whole(text):
    encoding = bpe.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    cut = list(bpe.pieces(text, size=20))
    assert "".join(cut) == text
    assert [i for p in cut for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


@pytest.mark.parametrize("space", [" ", "\n", "\t", " \r\n\u3000"])
def test_long_white_space(tokenizers, space):
    """Runs that the library still takes encode as it does; longer ones, which end it, decode to themselves."""
    ranks = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    encoding = bpe.load_encoding(ranks)
    for text in (f"a.{space * 30_000}b {space * 12_000}", space * 20_000, f"{space * 10_000}\x1c !{space * 10_001}7"):
        assert np.frombuffer(bpe.encode_text(ranks, text), "<u4").tolist() == encoding.encode_ordinary(text)
    text = f"one {space * 5_000_000}two"
    assert encoding.decode(np.frombuffer(bpe.encode_text(ranks, text), "<u4").tolist()) == text


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("abT1 ,.'\n\t sé漢!"), max_size=60))
@example(text="a \0b \0")
def test_cached_words_encode_like_the_whole(text):
    tokenizer = token_store.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer.encode([text])[0], "<u4").tolist() == whole


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 5000), max_size=600))
def test_elias_fano_returns_every_value(steps):
    values = np.cumsum(steps, dtype=np.int64)
    coded = token_store.EliasFano.encode(values)
    assert coded.values().tolist() == values.tolist()
    assert [coded[i] for i in range(len(values))] == values.tolist()
    with pytest.raises(IndexError):
        coded[len(values)]


def test_store_places_documents_in_order(spark, odd_documents, tokenizers, scratch):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    tokenizer = token_store.load_tokenizer(path).tokenizer
    found = token_store.stored_documents(odd_documents, f"{scratch}/store", path).orderBy("start").collect()
    ids = [r["doc_id"] for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i)) and len(ids) == odd_documents.count()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    start = 0
    for row in found:
        tokens = [*tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(tokens), zlib.crc32(np.array(tokens, "<u4").tobytes()))
        start += len(tokens)


def test_empty_tables(no_documents, tokenizers, scratch):
    assert bpe.round_trip_digests(no_documents, os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")).count() == 0
    assert token_store.stored_documents(no_documents, f"{scratch}/store", os.path.join(tokenizers, "byte_bpe_50k.json")).count() == 0

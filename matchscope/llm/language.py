"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchscope.llm.batches import add_columns, chunks

PROFILE_SIZE = 400
LONGEST = 3
UNKNOWN = "und"
SPACE = 32
SALTS = 64


@functools.cache
def _folded() -> np.ndarray:
    """For each code point the lower-case letter it stands for, or a space if it is no letter."""
    table = np.full(0x110000, SPACE, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _letters(text: str | None) -> np.ndarray:
    """A text as letters with single spaces around its words; empty if it has no letter."""
    codes = _folded()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate([[SPACE], codes, [SPACE]])
    codes = codes[np.append(True, (codes[1:] != SPACE) | (codes[:-1] != SPACE))]
    return codes if len(codes) > 1 else codes[:0]


def _grams(codes: np.ndarray) -> np.ndarray:
    """All n-grams of one to ``LONGEST`` characters, each packed into 21 bits a character."""
    found, gram = [codes[codes != SPACE]], codes
    for n in range(1, LONGEST):
        gram = (gram[:-1] << 21) | codes[n:]
        found.append(gram)
    return np.concatenate(found)


def _ranked(codes: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, the most frequent first; the smaller code goes first among equals."""
    grams, counts = np.unique(_grams(codes), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(samples: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The ranked n-grams of each language, counted over all texts of ``samples`` (``text``, ``lang``).

    Rows without text or language teach nothing.  Only the profiles, ``size``
    n-grams a language, come to the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                by_lang: dict[str, list[np.ndarray]] = {}
                for text, lang in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                    by_lang.setdefault(lang, []).append(_letters(text.as_py()))
                for lang, texts in by_lang.items():
                    grams, counts = np.unique(_grams(np.concatenate(texts)), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams)), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"]
                    )

    known = samples.select("text", "lang").where("text is not null and lang is not null")
    counts = known.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Rank within slices of a language first, so that no task sorts all its n-grams.
    order = [F.desc("n"), F.col("gram")]
    sliced = counts.withColumn("slice", F.pmod(F.xxhash64("gram"), F.lit(SALTS)))
    best = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= size)
    top = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= size)
    profiles: dict[str, list[tuple[int, int]]] = {}
    for row in top.select("lang", "rank", "gram").collect():
        profiles.setdefault(row["lang"], []).append((row["rank"], row["gram"]))
    return {lang: np.array([gram for _, gram in sorted(ranks)], np.int64) for lang, ranks in sorted(profiles.items())}


class Profiles:
    """Language profiles arranged to look up the ranks of many n-grams at once."""

    def __init__(self, profiles: dict[str, np.ndarray]) -> None:
        self.langs = list(profiles)
        self.size = max(map(len, profiles.values()), default=0)
        self.grams = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.values()]))
        self.ranks = np.full((len(self.langs), len(self.grams)), -1)
        for row, ranked in zip(self.ranks, profiles.values(), strict=True):
            row[np.searchsorted(self.grams, ranked)] = np.arange(len(ranked))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language with the least out-of-place distance and one minus that distance's share of the greatest."""
        codes = _letters(text)
        if not len(codes) or not self.langs:
            return UNKNOWN, 0.0
        ranked = _ranked(codes, self.size)
        at = np.minimum(np.searchsorted(self.grams, ranked), len(self.grams) - 1)
        known = self.grams[at] == ranked
        ranks = self.ranks[:, at[known]]
        moved = np.where(ranks < 0, self.size, np.minimum(np.abs(ranks - np.flatnonzero(known)), self.size))
        distance = moved.sum(axis=1) + self.size * int((~known).sum())
        best = int(distance.argmin())
        return self.langs[best], 1.0 - float(distance[best]) / (self.size * len(ranked))


def identify(df: DataFrame, profiles: dict[str, np.ndarray], keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each row from its whole ``text``.

    A text that is null or has no letter is ``und`` with score 0; of equally
    near languages the first by name is taken.
    """
    model = Profiles(profiles)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [model.classify(t.as_py()) for t in texts]
        return [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]

    return add_columns(df, "text", "lang_pred string, score double", compute, keep)


def held_out() -> Column:
    """Whether a document is kept from the learning of language profiles: a third of them by their id's checksum."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(3)) == 1


def identify_documents(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Learn profiles from the documents that are not held out, then identify all of them."""
    return identify(documents, learn_profiles(documents.where(~held_out())), keep)


def document_languages(documents: DataFrame) -> DataFrame:
    """Per document whether it was held out, its predicted language and the score."""
    return identify_documents(documents, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

"""From raw documents to token ids: the stages of a training corpus, each stored before the next."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchscope.llm import bpe, decontaminate, language, secret_scan, simhash
from matchscope.llm.queries import tokenizer_file
from matchscope.session import materialize


# What the operators read; they add columns of their own, which must not replace others of the input.
READ = ("doc_id", "text", "lang")


def packed(docs: DataFrame) -> DataFrame:
    """The columns of ``READ``, with all others inside one."""
    others = [c for c in docs.columns if c not in READ]
    return docs.select(*READ, F.struct(F.lit(0).alias("_"), *others).alias("other_columns"))


def unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` as ``packed`` put them away."""
    return found.select(*(F.col(c) if c in READ else F.col("other_columns")[c].alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that have no language: null texts and texts without letters.

    Without labelled documents no language can be learned and every prediction
    is unknown, so a text with letters stays whatever was predicted.
    """
    found = language.identify_documents(packed(docs))
    return unpacked(found.where((F.col("lang_pred") != language.UNKNOWN) | F.col("text").rlike(r"\p{L}")), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.

    Different texts that share an id belong to different groups and each stay.
    Documents without an id can't be told apart and all stay.
    """
    groups = simhash.near_duplicates(docs, shingle=3, distance=3)
    chosen = (F.col("doc_id") == F.col("component_id")) & (F.col("fingerprint") == F.col("first_fingerprint"))
    first = groups.where(chosen).select("doc_id", "fingerprint").distinct()
    named = packed(docs).join(first.select("doc_id").distinct(), "doc_id", "left_semi")
    kept = simhash.fingerprints(named, shingle=3).join(first, ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"])
    return unpacked(kept, docs).unionByName(docs.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item."""
    found = decontaminate.find_passages(packed(docs), spark.read.parquet(f"{root}/benchmark.parquet"))
    return unpacked(found.where("n_hit = 0"), docs)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask the secrets in every text and count its characters anew; all documents stay."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document."""
    coded = bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), keep=["doc_id", "lang", "source"])
    return coded.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmarks", without_benchmarks),
    ("without_secrets", without_secrets),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, storing each stage's result for the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"corpus-{name}")
    return docs

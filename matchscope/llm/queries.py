"""The operators with production settings, over the tables stored under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchscope.llm import bpe, centroids, decontaminate, language, licenses, main_text, pivot_search, secret_scan, simhash, token_store, toxicity, vector_links
from matchscope.session import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder named by ``TOKENIZER_DIR``, which every machine of the cluster holds."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_report(spark: SparkSession, root: str, further: DataFrame | None = None) -> DataFrame:
    """Which documents are licence texts, also of ``further`` ones (``license_id``, ``text``), and which licences their lines name."""
    return licenses.license_report(_table(spark, root, "documents"), further)


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all texts' token ids to a store and report each document's place in it."""
    path = run_dir(spark, "token-store")
    return token_store.stored_documents(_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return vector_links.near_vectors(_table(spark, root, "embeddings"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold secrets."""
    return secret_scan.secret_report(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.page_texts(_table(spark, root, "pages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 3 bits."""
    return simhash.near_duplicate_groups(_table(spark, root, "documents"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat passages of the benchmark."""
    return decontaminate.contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.document_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every text's token ids and of what they decode to."""
    return bpe.round_trip_digests(_table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return language.document_languages(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth embedding."""
    vectors = _table(spark, root, "embeddings")
    return pivot_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding around 16 centroids."""
    return centroids.cluster_vectors(_table(spark, root, "embeddings"))

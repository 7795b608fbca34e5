"""The stages of the corpus pipeline on rows built for them."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, scratch):
    clean = "The committee met on Tuesday to talk about the new bridge, and nobody agreed on its colour."
    passage = "seven green bottles were standing on the old stone wall near our house that night"
    other = "A long walk through the forest leads to the lake where children swim in summer."
    rows = [
        (1, clean), (2, clean), (2, clean), (3, None), (4, "12 34 !"), (5, f"He said {passage} and left."),
        (6, f"{other} password = abcdefgh12"), (None, "Nobody gave this text an identifier, so it simply stays where it is."),
    ]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    clashes = {"score": F.lit(7.5), "n_words": F.lit("own"), "fingerprint": F.lit(b"x"), "known_spans": F.lit(None).cast("int")}
    docs = docs.withColumns(clashes)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.schema.names == docs.schema.names
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        assert {(r["score"], r["n_words"], bytes(r["fingerprint"]), r["known_spans"]) for r in docs.collect()} == {(7.5, "own", b"x", None)}
        left.append(sorted((r["doc_id"] or 0) for r in docs.collect()))
    assert left == [[0, 1, 2, 2, 5, 6], [0, 1, 5, 6], [0, 1, 6], [0, 1, 6]]
    assert {r["text"] for r in docs.where("doc_id = 6").collect()} == {f"{other} [secret]"}
    assert corpus_pipeline.run(spark, scratch).count() == 3


def test_unlabelled_texts_stay(spark):
    rows = [(1, "Nobody labelled this text."), (2, None), (3, "12 34 !"), (4, "漢字"), (5, "")]
    docs = spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]


def test_different_texts_under_one_id_stay(spark):
    bridge = "The committee met on Tuesday to talk about the new bridge, and nobody agreed on its colour."
    lake = "A long walk through the forest leads to the lake where children swim in summer."
    bread = "Bake the loaf for forty minutes and let it cool before you cut the first slice."
    rows = [(7, bridge), (7, lake), (7, lake.upper()), (7, bread), (3, bread), (9, bridge)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    assert sorted((r["doc_id"], r["text"].lower()) for r in kept.collect()) == sorted([(3, bread.lower()), (7, bridge.lower()), (7, lake.lower())])


def test_empty_tables(spark, scratch, no_documents):
    no_documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0

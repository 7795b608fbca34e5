"""Tables with a lasting place: replaced, updated, reused, resumed and never half written."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchscope.plans import exploration, ingest, modelling, segmentation, streams
from matchscope.schemas import GAME_EVENTS, MATCHES
from matchscope.sources import SchemaDriftError, read_delivery, store
from matchscope.streaming import jobs

ROW = T.StructType([T.StructField("matchid", T.LongType()), T.StructField("value", T.LongType())])


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def update(spark, path, contents: dict[int, list[int]]) -> None:
    new = spark.createDataFrame([(m, v) for m, values in contents.items() for v in values], ROW)
    store.upsert_matches(spark, path, new, spark.createDataFrame([(m,) for m in [*contents, None]], "matchid long"))


def test_updates_replace_whole_matches(spark, scratch):
    random.seed(3)
    want: dict[int, list[int]] = {}
    for _ in range(8):
        new = {random.randrange(6): [random.randrange(99) for _ in range(random.randrange(4))] for _ in range(2)}
        update(spark, scratch, new)
        want |= new
        assert rows(store.read_store(spark, scratch, ROW)) == sorted((m, v) for m, values in want.items() for v in values)
    some = spark.createDataFrame([(2,), (4,), (77,)], "matchid long")
    assert rows(store.read_store(spark, scratch, ROW, some)) == sorted((m, v) for m in (2, 4) for v in want.get(m, []))


def test_stopped_write_changes_nothing(spark, scratch):
    update(spark, scratch, {1: [10], 2: [20]})

    class Stopped(RuntimeError):
        pass

    def stop(*_):
        raise Stopped

    # The rows of the new batch are written, but not yet which matches they replace.
    with pytest.MonkeyPatch.context() as patched:
        plain = DataFrameWriter.parquet
        patched.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: stop() if path.endswith("/matches") else plain(self, path, *a, **k))
        with pytest.raises(Stopped):
            update(spark, scratch, {1: [11], 3: [30]})
    assert spark.read.parquet(f"{scratch}/rows").count() == 4
    assert rows(store.read_store(spark, scratch, ROW)) == [(1, 10), (2, 20)]
    update(spark, scratch, {1: [12]})
    assert rows(store.read_store(spark, scratch, ROW)) == [(1, 12), (2, 20)]


def test_jobs_replace_and_reuse_stored_tables(spark, data_dir, scratch):
    root, tables = f"{data_dir}/sf0.001", "reused_tables"
    segments = segmentation.segment_windows(spark, root, tables).count()
    for _ in range(2):
        assert segmentation.segment_features(spark, root, tables).count() == segments
    matrix = modelling.standardize_features(spark, root, tables).count()
    assert spark.table("reused_tables.features").count() == segments
    nowhere = f"{scratch}/nowhere"  # these jobs need no raw table any more
    assert modelling.archetype_weights(spark, nowhere, tables).count() == matrix
    assert segmentation.match_segment_summary(spark, nowhere, tables).agg(F.sum("segments")).first()[0] == segments


def test_stopped_feature_job_resumes(spark, data_dir, scratch):
    """A second delivery is added to the first, and a run without news changes nothing."""
    source, root = f"{data_dir}/sf0.001", f"{scratch}/in"
    events = spark.read.schema(GAME_EVENTS).parquet(f"{source}/game_events.parquet")
    spark.read.parquet(f"{source}/participant_frames.parquet").write.parquet(f"{root}/participant_frames.parquet")
    found = []
    for part in (0, 1, None):
        if part is not None:
            events.where(F.col("eventid") % 2 == part).write.parquet(f"{root}/game_events_{part}.parquet")
        found.append(rows(streams.segment_features_incremental(spark, root, f"{scratch}/state")))
    assert found[0] != found[1] == found[2] == rows(segmentation.segment_features(spark, source))


def test_drift_in_one_of_several_files_fails(spark, data_dir, scratch):
    events = spark.read.schema(GAME_EVENTS).parquet(f"{data_dir}/sf0.001/game_events.parquet").limit(20)
    drifted = {"renamed": events.withColumnRenamed("position", "place"), "retyped": events.withColumn("timestamp", F.col("timestamp").cast("string"))}
    for name, changed in drifted.items():
        path = f"{scratch}/{name}/game_events.parquet"
        events.write.parquet(path)
        assert read_delivery(spark, f"{scratch}/{name}", "game_events").count() == 20
        changed.write.mode("append").parquet(path)
        with pytest.raises(SchemaDriftError):
            read_delivery(spark, f"{scratch}/{name}", "game_events")


@pytest.mark.parametrize("column", ["position", "killerid", "ingest_time"])
def test_file_without_a_column_fails(spark, data_dir, scratch, column):
    events = spark.read.schema(GAME_EVENTS).parquet(f"{data_dir}/sf0.001/game_events.parquet").limit(20)
    path = f"{scratch}/game_events.parquet"
    events.write.parquet(path)
    assert rows(read_delivery(spark, scratch, "game_events").select("eventid", column)) == rows(events.select("eventid", column))
    events.drop(column).write.mode("append").parquet(path)
    with pytest.raises(Exception, match=f"missing column {column}"):
        ingest.event_ingest(spark, scratch)


def test_versions_are_merged_into_the_callers_table(spark, data_dir, scratch):
    """A later delivery updates the table that an earlier one left; the same again changes nothing."""
    versions = spark.read.schema(MATCHES).parquet(f"{data_dir}/odd/matches.parquet").cache()
    middle = versions.agg(F.percentile_approx(F.unix_micros("updated_at"), 0.5)).first()[0]
    old = F.unix_micros("updated_at") <= middle
    found = []
    for name, part in (("new", ~old), ("old", old), ("again", old)):
        versions.where(part).write.parquet(f"{scratch}/{name}/matches.parquet")
        found.append(rows(ingest.match_versions_upsert(spark, f"{scratch}/{name}", f"{scratch}/state")))
    assert found[0] != found[1] == found[2] == rows(ingest.match_versions_upsert(spark, f"{data_dir}/odd"))


def test_live_counts_follow_every_batch(spark, data_dir, scratch):
    source, root, state = f"{data_dir}/sf0.001", f"{scratch}/in", f"{scratch}/state"
    events = spark.read.schema(GAME_EVENTS).parquet(f"{source}/game_events.parquet")
    spark.read.parquet(f"{source}/matches.parquet").write.parquet(f"{root}/matches.parquet")
    totals = []
    for part in (0, 1):
        events.where(F.col("eventid") % 2 == part).write.parquet(f"{root}/game_events_{part}.parquet")
        found = streams.stream_live_kill_counts(spark, root, state)
        live = store.read_store(spark, f"{state}/counts", jobs.KILL_COUNTS)
        assert rows(live) == rows(found)
        totals.append(live.agg(F.sum(F.col("on_time_kills") + F.col("late_kills"))).first()[0])
    assert 0 < totals[0] < totals[1]


def test_invalid_records_are_counted(spark, data_dir, monkeypatch):
    stored = {}
    plain = exploration.write_table
    monkeypatch.setattr(exploration, "write_table", lambda df, path: (stored.update({path.split("/")[-1]: path}), plain(df, path)))
    found = exploration.participant_stats_expand(spark, f"{data_dir}/odd")
    assert spark.read.parquet(stored["report"]).first()["invalid_records"] == found.where("not valid").count() > 0

"""Ingest and upsert jobs that store clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchscope.operators import ingest, matches
from matchscope.schemas import MATCHES
from matchscope.session import run_dir
from matchscope.sources import read_delivery, write_table
from matchscope.sources.store import read_store, upsert_matches


def ingest_events(spark: SparkSession, raw: DataFrame, out: str) -> dict:
    """Store the clean event table and its quarantine below ``out``; return the counts."""
    clean = ingest.clean_events(raw)
    write_table(clean, f"{out}/events")
    stored = spark.read.parquet(f"{out}/events")
    write_table(ingest.quarantine(stored), f"{out}/quarantine")
    read_n = raw.count()
    written = stored.count()
    report = {
        "read": read_n, "written": written, "dropped": read_n - written,
        "quarantined": spark.read.parquet(f"{out}/quarantine").count(),
    }
    write_table(spark.createDataFrame([report]), f"{out}/report")
    return report


def event_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "event_ingest")
    ingest_events(spark, read_delivery(spark, root, "game_events"), out)
    return spark.read.parquet(f"{out}/events")


def frame_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "frame_ingest")
    write_table(ingest.clean_frames(read_delivery(spark, root, "participant_frames")), f"{out}/frames")
    return spark.read.parquet(f"{out}/frames")


def merge_match_versions(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Merge one batch of delivered match versions into the stored version state.

    Only the batch's matches are rewritten; replaying a batch changes nothing.
    """
    batch = batch.select(*MATCHES.fieldNames())
    affected = batch.select("matchid").distinct()
    current = read_store(spark, table, MATCHES, affected)
    merged = matches.version_state(current.unionByName(batch))
    upsert_matches(spark, table, merged, affected)


def published_matches(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """(latest version of each match, conflicting versions) of a stored version state."""
    return matches.resolve_versions(read_store(spark, table, MATCHES))


def match_versions_upsert(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Merge the delivered versions into the match table below ``state``, or into an empty one; return its latest versions."""
    out = state or run_dir(spark, "match_versions")
    merge_match_versions(spark, f"{out}/state", read_delivery(spark, root, "matches"))
    latest, conflicts = published_matches(spark, f"{out}/state")
    write_table(conflicts, f"{out}/conflicts")
    write_table(latest, f"{out}/matches")
    return spark.read.parquet(f"{out}/matches")


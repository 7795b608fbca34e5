"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on; they only fill in values the cluster did not set.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "matchscope", conf: dict | None = None) -> SparkSession:
    """Return a session with the library defaults, keeping any setting already made."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, else the warehouse.

    Jobs write intermediate and result tables below it, so they survive the
    loss of any executor.  On a cluster a warehouse on the local disk, which is
    Spark's default, would lose them, so that is an error.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    _, files = hadoop_path(spark, value)
    if files.getScheme() == "file" and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every machine can reach")
    return value


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/matchscope/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and return the stored copy.

    Used for small intermediate tables that later steps read more than once:
    the source plan runs once, repeated reads hit the written files (with
    column pruning and filter pushdown), and a lost executor re-reads files
    instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    made = _intermediates.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Like :func:`materialize` of what ``build`` returns, and remove the intermediates it made."""
    path = run_dir(spark, name)
    made = _intermediates.get()
    if made is not None:
        made.append(path)
    with temporary_tables(spark):
        build().write.parquet(path)
    return spark.read.parquet(path)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """``path`` and the file system that holds it, whichever store that is."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


# Folders that materialize() made inside the current temporary_tables() block.
_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediates made inside the block at its end; write what builds on them before."""
    made: list[str] = []
    outer = _intermediates.set(made)
    try:
        yield
    finally:
        _intermediates.reset(outer)
        for path in made:
            folder, files = hadoop_path(spark, path)
            files.delete(folder, True)

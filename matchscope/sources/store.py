"""Tables that keep their place: named ones in the catalog, and ones updated match by match.

A table updated match by match is a folder with two Parquet tables, both
partitioned by the number of the batch that was written: ``rows``, and
``matches``, the matches that a batch replaces.  A match's rows are those of its
newest batch.  ``matches`` is written last, so a stopped write changes nothing
and can be repeated.  A table takes one writer at a time; what newer batches
replaced stays for readers still at work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchscope.session import hadoop_path, settled, shared_dir, temporary_tables

BATCH = "_batch"
MATCHES_SCHEMA = f"matchid bigint, {BATCH} bigint"


def save_named(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the catalog table ``name`` in place of an earlier one; return the stored table.

    Its files lie below the shared folder.  ``df`` must not read the table that it replaces.
    """
    spark = df.sparkSession
    database, _, _ = name.rpartition(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    path = f"{shared_dir(spark)}/matchscope/tables/{name.replace('.', '/')}"
    df.write.format("parquet").mode("overwrite").option("path", path).saveAsTable(name)
    return spark.table(name)


def kept_table(spark: SparkSession, database: str | None, name: str, build: Callable[[], DataFrame], refresh: bool = False) -> DataFrame:
    """The table ``name`` that an earlier job left in ``database``; built first if there is none, or anew with ``refresh``.

    Without a database it is built for the caller alone.
    """
    if database is None:
        return settled(spark, build, name)
    if refresh or not spark.catalog.tableExists(f"{database}.{name}"):
        with temporary_tables(spark):
            return save_named(build(), f"{database}.{name}")
    return spark.table(f"{database}.{name}")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    folder, files = hadoop_path(spark, path)
    return files.exists(folder)


def read_store(spark: SparkSession, path: str, schema: T.StructType, matchids: DataFrame | None = None) -> DataFrame:
    """The rows of a table updated match by match, or those of ``matchids`` only; empty before the first update."""
    if not exists(spark, f"{path}/matches"):
        return spark.createDataFrame([], schema)
    replaced = spark.read.schema(MATCHES_SCHEMA).parquet(f"{path}/matches")
    if matchids is not None:
        replaced = replaced.join(matchids.select("matchid").distinct(), "matchid", "left_semi")
    newest = replaced.groupBy("matchid").agg(F.max(BATCH).alias(BATCH))
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(f"{path}/rows")
    return rows.join(newest, ["matchid", BATCH]).select(*schema.fieldNames())


def upsert_matches(spark: SparkSession, path: str, rows: DataFrame, matchids: DataFrame) -> None:
    """Replace every stored row of the matches in ``matchids`` with ``rows``.

    ``rows`` holds the complete new contents of those matches (possibly none
    for a match).  Rows without a match id are not stored.
    """
    named = matchids.select("matchid").where("matchid is not null").distinct()
    if named.isEmpty():
        return
    # Rows of a stopped write count too, so that its number isn't used again.
    written = [spark.read.schema(MATCHES_SCHEMA).parquet(f"{path}/{t}").agg(F.max(BATCH)).first()[0] for t in ("rows", "matches") if exists(spark, f"{path}/{t}")]
    batch = F.lit(1 + max((n for n in written if n is not None), default=0)).cast("long")
    for table, df in (("rows", rows.where("matchid is not null")), ("matches", named)):
        df.withColumn(BATCH, batch).write.mode("append").partitionBy(BATCH).parquet(f"{path}/{table}")

"""Scans and sinks: stored Parquet tables and CSV exports.

Tables are read with a declared schema.  Before the scan is planned the file
schema is compared with the declaration, so a renamed column or a changed type
fails the job up front instead of silently producing nulls downstream.
"""

from __future__ import annotations

import secrets

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchscope.schemas import TABLES


class SchemaDriftError(ValueError):
    """The stored files do not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, what: str = "table") -> None:
    """Raise when a declared column is missing or has another type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaDriftError(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema, failing on drift."""
    declared = schema or TABLES[name]
    path = table_path(root, name)
    check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_delivery(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but compare the schemas of all files, as newly delivered data needs.

    Spark merges the files' schemas in a distributed step.  A column of another
    type, or one that is not declared, such as a renamed one, in any file fails.
    So does, once its rows are read, a file that merely lacks a column.
    """
    declared, path = TABLES[name], table_path(root, name)
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaDriftError(f"{path}: files disagree on a column's type") from error
    unknown = [c for c in merged.fieldNames() if c not in declared.fieldNames()]
    if unknown:
        raise SchemaDriftError(f"{path}: undeclared columns {', '.join(unknown)}")
    check_schema(merged, declared, path)
    return _complete_rows(spark, path, declared)


def _complete_rows(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """The rows at ``path``; reading one from a file that lacks a declared column fails.

    Spark fills a column that a file lacks with the column's default.  Here that
    is a value drawn anew for each read, which no data holds.
    """
    drawn = secrets.randbits(62)
    defaults = {T.LongType(): f"{-drawn}L", T.StringType(): f"'absent {drawn}'", T.TimestampType(): f"TIMESTAMP '0001-01-02 00:00:00.{drawn % 10**6:06}'"}
    marked = T.StructType([
        T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": defaults[f.dataType], "CURRENT_DEFAULT": defaults[f.dataType]} if f.dataType in defaults else {})
        for f in declared.fields
    ])

    def checked(f: T.StructField) -> Column:
        if f.dataType not in defaults:
            return F.col(f.name)
        missing = F.raise_error(F.concat(F.lit(f"missing column {f.name} in "), F.input_file_name()))
        return F.when(F.col(f.name) == F.expr(defaults[f.dataType]), missing).otherwise(F.col(f.name)).alias(f.name)

    return spark.read.schema(marked).parquet(path).select(*map(checked, declared.fields))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Store ``df`` as Parquet; ``overwrite`` replaces an earlier result at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Export ``df`` as a folder of CSV files, each with one header line.

    Doubles are written in plain decimal form (no exponent) so any CSV reader
    gets the same numbers back.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.col(field.name).cast(T.DecimalType(38, 10)).cast("string").alias(field.name))
        else:
            cols.append(F.col(field.name))
    df.select(*cols).write.mode(mode).option("header", True).option("sep", sep).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",") -> DataFrame:
    """Read a CSV folder with a header line.

    With ``schema`` the header of every file must name exactly the declared
    columns in order (``enforceSchema`` off makes Spark check each file); without
    it types are inferred.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).option("mode", "FAILFAST").csv(path)

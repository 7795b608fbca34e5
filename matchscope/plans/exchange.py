"""Feature-table exchange with the modelling step: CSV export and load; match filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchscope.operators import matches
from matchscope.plans.segmentation import stored_features
from matchscope.schemas import SEGMENT_FEATURES
from matchscope.session import run_dir
from matchscope.sources import read_csv, read_table, write_csv


def export_features(spark: SparkSession, features: DataFrame, path: str) -> DataFrame:
    """Write the feature table as CSV with headers and return it read back, row count checked."""
    write_csv(features, path)
    back = read_csv(spark, path, SEGMENT_FEATURES)
    expected, got = features.count(), back.count()
    if expected != got:
        raise RuntimeError(f"CSV export wrote {got} rows, expected {expected}")
    return back


def load_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported feature CSV (header checked against the schema); window time in minutes."""
    df = read_csv(spark, path, SEGMENT_FEATURES)
    return df.withColumn("timestamp", F.col("timestamp") / F.lit(60000.0))


def feature_csv_export(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return export_features(spark, stored_features(spark, root, tables), f"{run_dir(spark, 'feature_csv')}/features_csv")


def feature_csv_load(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    path = f"{run_dir(spark, 'feature_csv')}/features_csv"
    export_features(spark, stored_features(spark, root, tables), path)
    return load_features_csv(spark, path)


def valid_match_segment_features(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    valid = matches.valid_matches(read_table(spark, root, "matches"))
    return stored_features(spark, root, tables).join(valid.select("matchid"), "matchid", "left_semi")

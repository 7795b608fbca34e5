"""Runnable jobs: each reads the stored tables under a root folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds one Parquet table per
name (``game_events.parquet``, ``participant_frames.parquet`` and so on).
Jobs that store results write below ``spark.checkpoint.dir`` and return the
stored table read back.
"""

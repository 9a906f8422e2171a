"""Streaming sources: report files and export-line files landing in a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.cleaning import drop_empty_rows, normalize_text, row_keys, string_columns
from roadlens.plans.incidents import with_features
from roadlens.schema import COLLISION_REPORTS, FEED_LINES, PROCESSED_COLUMNS


def report_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Report rows from Parquet files landing under ``landing`` (a folder or glob)."""
    reader = spark.readStream.schema(COLLISION_REPORTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def feed_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw export lines from Parquet files landing under ``landing``; one file holds whole exports."""
    reader = spark.readStream.schema(FEED_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def without_copies(reports: DataFrame, prepare: Callable[[DataFrame], DataFrame] = drop_empty_rows) -> DataFrame:
    """Drop empty rows and exact copies, however much later than their original they arrive.

    Copies have the same report number, arrival time and hashes of the whole row. The
    de-duplication state never expires; it holds these four numbers, not the row. ``prepare`` drops
    the empty rows and may add columns.
    """
    same = [F.col("dr_number").alias("_number"), F.col("ingest_ts").alias("_arrived"), *row_keys(reports)]
    rows = prepare(reports)
    keyed = rows.select("*", *same)
    keys = [c for c in keyed.columns if c not in rows.columns]
    return keyed.dropDuplicates(keys).drop(*keys)


def processed_stream(reports: DataFrame) -> DataFrame:
    """Processed incidents from a report stream: the default cleaning, done incrementally."""
    return (
        without_copies(reports, with_features)
        .transform(normalize_text, string_columns(reports))
        .select(*PROCESSED_COLUMNS)
    )

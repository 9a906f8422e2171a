"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known table with its declared schema; no inference pass is made."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def collision_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collision_reports")


def area_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_directory")


def district_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "district_directory")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")

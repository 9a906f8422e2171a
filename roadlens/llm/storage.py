"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import run_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of an operator, under ``spark.checkpoint.dir``."""
    return run_dir(spark, name)


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written as Parquet to ``folder`` and read back.

    Later steps read the files instead of computing ``df`` again, also after the
    loss of an executor.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_with_key(df: DataFrame, folder: str) -> tuple[DataFrame, str]:
    """``df`` stored with a column that numbers its rows uniquely, and that column's name.

    The numbers are written with the rows, so every later read sees the same ones.
    """
    key = f"row_{uuid.uuid4().hex}"
    return stored(df.withColumn(key, F.monotonically_increasing_id()), folder), key


def place_in_file(table: DataFrame) -> Column:
    """The file and the row number in it at which each row of a Parquet table stands.

    ``table`` must be the table as read, as a join or an explode would repeat places.
    """
    source = table.metadataColumn("_metadata")
    return F.struct(source["file_path"].alias("file"), source["row_index"].alias("number"))

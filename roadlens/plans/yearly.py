"""The processed table stored by year.

A load writes only the years to which it adds incidents, each whole, into a folder of its
own: ``<table>/load=<time>/year=<year>``. Readers take each year from the newest complete load
that holds it, so the files of other years are never touched, a load that dies half-way
changes nothing, and a report on one year reads that year's files only. Incidents without
a date form a year of their own. One load at a time may write a table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from roadlens.functions.text import clean_text
from roadlens.operators.cleaning import drop_empty_rows, normalize_text, row_digest, string_columns
from roadlens.operators.features import add_calendar_features
from roadlens.plans.incidents import with_incidents
from roadlens.schema import PROCESSED, PROCESSED_COLUMNS
from roadlens.sources import versioned

LOAD_PREFIX = "load="

# The digest of the raw row finds copies that arrive with a later load.
STORED = StructType([*PROCESSED.fields, StructField("row_digest", BinaryType())])


def _year_folders(spark: SparkSession, table: str) -> list[str]:
    """For each year, its folder in the newest load that holds it."""
    loads = versioned.committed_children(spark, table, LOAD_PREFIX)
    if not loads:
        return []
    files = spark.read.schema(STORED).option("basePath", table).parquet(*[f"{table}/{name}" for name in loads]).inputFiles()
    newest: dict[str, str] = {}
    for load, year in sorted({tuple(path.split("/")[-3:-1]) for path in files}):
        newest[year] = load
    return [f"{table}/{load}/{year}" for year, load in newest.items()]


def _stored(spark: SparkSession, table: str) -> DataFrame:
    folders = _year_folders(spark, table)
    if not folders:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).option("basePath", table).parquet(*folders).select(*STORED.fieldNames())


def read_by_year(spark: SparkSession, table: str) -> DataFrame:
    """The processed incidents of all loads; a condition on ``year`` limits the files read."""
    return _stored(spark, table.rstrip("/")).select(*PROCESSED_COLUMNS)


def _in_years(years: list[int | None]) -> Column:
    """Whether ``year`` is one of ``years``, where None stands for incidents without a date."""
    dated = F.col("year").isin([y for y in years if y is not None])
    return F.coalesce(dated, F.lit(False)) if None not in years else dated | F.col("year").isNull()


def _timestamp(value: dt.datetime | None) -> Column:
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def add_reports(raw: DataFrame, table: str) -> DataFrame:
    """Clean ``raw`` and add what the table lacks; return the added incidents.

    Exact copies of rows that the table has add nothing, so a load can be repeated.
    """
    spark, table = raw.sparkSession, table.rstrip("/")
    dated = drop_empty_rows(raw).withColumn("_date_text", clean_text(F.col("date_occurred")))
    fresh = (
        add_calendar_features(dated.withColumn("row_digest", F.unhex(row_digest(raw))), date_col="_date_text")
        .dropDuplicates(["row_digest"])
        .transform(normalize_text, string_columns(raw))
        .select(*STORED.fieldNames())
    )
    load = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + f"-{uuid.uuid4().hex[:8]}"
    # Folders whose names begin with an underscore are no part of the table.
    added_path = f"{table}/_added/{load}"
    before = _stored(spark, table)
    # Copies arrived at the same time, so only the table's rows of that period can be copies.
    first, last = raw.agg(F.min("ingest_ts"), F.max("ingest_ts")).first()
    arrived = F.col("ingest_ts")
    same_period = before.where(arrived.isNull() | arrived.between(_timestamp(first), _timestamp(last)))
    fresh.join(same_period.select("row_digest"), "row_digest", "left_anti").write.option("compression", "zstd").parquet(added_path)
    added = spark.read.schema(STORED).parquet(added_path)
    years = [row[0] for row in added.select("year").distinct().collect()]
    if years:
        whole = before.where(_in_years(years)).unionByName(added)
        # One file for a small year, several for a large one.
        whole.hint("rebalance", F.col("year")).write.option("compression", "zstd").partitionBy("year").parquet(f"{table}/{LOAD_PREFIX}{load}")
    return added.select(*PROCESSED_COLUMNS)


def load_summary(table: DataFrame, added: DataFrame) -> DataFrame:
    """Incidents per year, how many of them a load added, and whether it replaced the year."""
    rows = table.select("year", F.lit(0).alias("n_added"), F.lit(1).alias("n"))
    more = added.select("year", F.lit(1).alias("n_added"), F.lit(0).alias("n"))
    return (
        rows.unionByName(more)
        .groupBy("year")
        .agg(F.sum("n").alias("incident_count"), F.sum("n_added").alias("added_count"))
        .withColumn("replaced", F.col("added_count") > 0)
    )


def load_summary_sql(later: str) -> str:
    """DuckDB SQL for the summary of a second load of the raw rows that meet the condition ``later``."""
    return with_incidents(f"""
SELECT year, count(*) AS incident_count,
  CAST(count(*) FILTER ({later}) AS BIGINT) AS added_count, count(*) FILTER ({later}) > 0 AS replaced
FROM incidents GROUP BY year
""")

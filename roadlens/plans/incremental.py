"""Keep derived tables current as new reports arrive.

Two maintained tables:

* the processed incident table, appended with the cleaned rows of each new
  increment of the feed (:func:`process_new_reports`);
* the current-reports table, with one row per report number, merged with each
  new batch (:func:`merge_latest_versions`).

Both keep their state in the table folder itself: a run writes a new folder
and Spark's ``_SUCCESS`` marker commits it. A run that stops part-way leaves
no committed folder, so the next run starts from the last committed state and
neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.cleaning import drop_empty_rows, drop_exact_copies
from roadlens.operators.versions import merge_versions, version_rows
from roadlens.functions.text import UNICODE_SPACE_CLASS
from roadlens.plans.incidents import clean_incidents, date_parse_sql, text_clean_sql
from roadlens.schema import COLLISION_REPORTS, PROCESSED, RAW_COLUMNS
from roadlens.sources import versioned

BATCH_PREFIX = "batch="


_MARK_FORMAT = "%Y%m%dT%H%M%S%f"


def _batch_name(mark: dt.datetime | None) -> str:
    label = "none" if mark is None else mark.strftime(_MARK_FORMAT)
    return f"{BATCH_PREFIX}{label}-{uuid.uuid4().hex[:8]}"


def _high_water(names: list[str]) -> dt.datetime | None:
    labels = [n[len(BATCH_PREFIX):].split("-")[0] for n in names]
    marks = [dt.datetime.strptime(x, _MARK_FORMAT) for x in labels if x != "none"]
    return max(marks) if marks else None


def _ntz(mark: dt.datetime):
    return F.lit(mark.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def processed_batches(spark: SparkSession, table_path: str) -> list[str]:
    return [
        f"{table_path.rstrip('/')}/{n}"
        for n in versioned.committed_children(spark, table_path, BATCH_PREFIX)
    ]


def read_processed(spark: SparkSession, table_path: str) -> DataFrame:
    """All committed increments of the processed table."""
    folders = processed_batches(spark, table_path)
    if not folders:
        return spark.createDataFrame([], PROCESSED)
    return spark.read.schema(PROCESSED).parquet(*folders)


def _boundary_path(table_path: str, batch_name: str) -> str:
    return f"{table_path.rstrip('/')}/_boundary/{batch_name}"


def process_new_reports(raw: DataFrame, table_path: str) -> int:
    """Append the cleaned rows of reports newer than the last processed ones.

    The first run takes every row (NULL arrival times included); later runs
    take rows whose ``ingest_ts`` is at or after the high-water mark of the
    committed increments, a filter Spark pushes into the Parquet scan. Exact
    copies of kept rows carry the same ``ingest_ts``, so only rows at the mark
    itself can repeat one: each increment stores its raw rows at its mark, and
    the next run drops fresh rows equal to one of them. Returns the number of
    rows appended.
    """
    spark = raw.sparkSession
    names = versioned.committed_children(spark, table_path, BATCH_PREFIX)
    mark = _high_water(names)
    fresh = raw.select(*RAW_COLUMNS)
    if names:
        if mark is None:
            fresh = fresh.where(F.col("ingest_ts").isNotNull())
        else:
            fresh = fresh.where(F.col("ingest_ts") >= _ntz(mark))
            last = max(n for n in names if n[len(BATCH_PREFIX):].startswith(mark.strftime(_MARK_FORMAT)))
            kept = spark.read.schema(COLLISION_REPORTS).parquet(_boundary_path(table_path, last))
            same = [fresh[c].eqNullSafe(kept[c]) for c in RAW_COLUMNS]
            fresh = fresh.join(kept, same, "left_anti")
    # One pass over the arrival-time column only; empty rows have no arrival time.
    newest = fresh.agg(F.max("ingest_ts")).first()[0]
    if names and newest is None:
        return 0
    new_mark = newest if newest is not None else mark
    name = _batch_name(new_mark)
    if new_mark is None:
        at_mark = fresh.limit(0)
    else:
        at_mark = drop_exact_copies(drop_empty_rows(fresh.where(F.col("ingest_ts") == _ntz(new_mark))))
    if new_mark is not None and mark is not None and new_mark == mark:
        at_mark = at_mark.unionByName(kept)
    at_mark.write.mode("errorifexists").parquet(_boundary_path(table_path, name))
    folder = f"{table_path.rstrip('/')}/{name}"
    clean_incidents(fresh).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder).count()


def merge_latest_versions(batch_raw: DataFrame, table_path: str) -> str:
    """Merge a batch of raw reports into the current-reports table; return the new version folder."""
    spark = batch_raw.sparkSession
    folder = versioned.latest_version(spark, table_path)
    current = spark.read.parquet(folder) if folder else None
    merged = merge_versions(current, version_rows(batch_raw))
    return versioned.write_version(merged.write, table_path)


# DuckDB SQL for all versions of all reports, as the current-reports table shows them.
VERSIONS_SQL = f"""
SELECT dr_number, ingest_ts, occurred_date,
  CAST(CASE WHEN time_occurred IS NOT NULL THEN least(greatest(floor(time_occurred / 100), 0), 23)
    WHEN occurred_date IS NOT NULL THEN 0 END AS INTEGER) AS hour,
  area_id, area_name, address, victim_age
FROM (
  SELECT * REPLACE (
      {text_clean_sql("area_name")} AS area_name,
      {text_clean_sql(f"regexp_replace(address, '{UNICODE_SPACE_CLASS}+', ' ', 'g')")} AS address),
    {date_parse_sql(text_clean_sql("date_occurred"))} AS occurred_date
  FROM collision_reports WHERE dr_number IS NOT NULL
)
"""
_TIE_BREAK_SQL = """area_id NULLS LAST, area_name NULLS LAST, address NULLS LAST,
  occurred_date NULLS LAST, hour NULLS LAST, victim_age NULLS LAST"""


def current_versions_sql(known: str) -> str:
    """DuckDB SQL for the current-reports table over the raw rows that meet the condition ``known``."""
    return f"""
SELECT * FROM ({VERSIONS_SQL}) WHERE {known}
QUALIFY row_number() OVER (PARTITION BY dr_number ORDER BY ingest_ts DESC NULLS LAST, {_TIE_BREAK_SQL}) = 1
"""


# DuckDB SQL for the current-reports table over the whole raw table.
UPSERT_LATEST_VERSIONS_SQL = current_versions_sql("true")

# DuckDB SQL for the history of every report.
REPORT_HISTORY_SQL = f"""
SELECT dr_number,
  CAST(row_number() OVER by_arrival AS INTEGER) AS version_no,
  ingest_ts AS valid_from,
  lead(ingest_ts) OVER by_arrival AS valid_to,
  occurred_date, hour, area_id, area_name, address, victim_age
FROM (
  SELECT * FROM ({VERSIONS_SQL})
  QUALIFY row_number() OVER (PARTITION BY dr_number, ingest_ts ORDER BY {_TIE_BREAK_SQL}) = 1
)
WINDOW by_arrival AS (PARTITION BY dr_number ORDER BY ingest_ts NULLS FIRST)
"""

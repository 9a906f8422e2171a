"""Data-quality reports over the raw report table, and the validation job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import profiling, validation
from roadlens.operators.features import auto_timestamps
from roadlens.plans.incidents import date_parse_sql, strip_sql, text_clean_sql
from roadlens.schema import RAW_COLUMNS
from roadlens.session import run_dir


def table_summary(raw: DataFrame) -> DataFrame:
    return profiling.table_summary(raw)


def null_profile(raw: DataFrame) -> DataFrame:
    return profiling.null_profile(raw)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    return profiling.cleaning_audit(raw)


def sample_preview(raw: DataFrame) -> DataFrame:
    return profiling.preview(raw, 5)


def converted_reports(raw: DataFrame) -> DataFrame:
    """Raw reports with date- and time-named text columns converted to timestamps where they parse."""
    return auto_timestamps(raw)


def validate_and_quarantine(
    raw: DataFrame, areas: DataFrame, districts: DataFrame, quarantine_path: str, passing_path: str
) -> DataFrame:
    """Write rows that break a rule to one table and all others to another; return the rule counts.

    The checked rows are stored once, under the checkpoint folder, and the rule counts are
    gathered with ``observe`` meanwhile; both tables are then read from there.
    """
    spark = raw.sparkSession
    checked_path = f"{run_dir(spark, 'validation')}/checked"
    flagged = validation.flag_rules(raw, areas, districts)
    seen = Observation("validation")
    observed = flagged.observe(
        seen,
        F.count(F.lit(1)).alias("_checked"),
        *[F.count_if(F.col(f"rule_{r}")).alias(r) for r in validation.RULES],
    )
    observed.write.parquet(checked_path)
    counts = seen.get
    checked = int(counts["_checked"])
    rows = [(r, int(counts[r]), _percent(int(counts[r]), checked)) for r in validation.RULES]
    stored = spark.read.schema(flagged.schema).parquet(checked_path)
    validation.quarantine(stored, RAW_COLUMNS).write.mode("errorifexists").parquet(quarantine_path)
    validation.passing(stored, RAW_COLUMNS).write.mode("errorifexists").parquet(passing_path)
    return spark.createDataFrame(rows, "rule string, violations bigint, percentage double")


def _percent(part: int, total: int) -> float:
    if total <= 0:
        return 0.0
    return ((part * 20000 + total) // (2 * total)) / 100.0


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


TABLE_SUMMARY_SQL = """
SELECT CAST(column_index AS INTEGER) AS ordinal, column_name,
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
    WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
  (SELECT count(*) FROM collision_reports) AS row_count,
  CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = 'collision_reports') AS INTEGER) AS column_count
FROM duckdb_columns() WHERE table_name = 'collision_reports'
ORDER BY ordinal
"""

_NULL_COUNTS = ",\n    ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('latitude', 'longitude') else ''}) AS BIGINT) AS {c}"
    for c in RAW_COLUMNS
)

NULL_PROFILE_SQL = f"""
SELECT column_name, null_count,
  CAST((null_count * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS null_percentage
FROM (
  UNPIVOT (SELECT count(*) AS total,
    {_NULL_COUNTS}
  FROM collision_reports)
  ON {", ".join(RAW_COLUMNS)} INTO NAME column_name VALUE null_count
)
WHERE null_count > 0
ORDER BY null_count DESC, column_name
"""

_ALL_NULL = " AND ".join(f"{c} IS NULL" for c in RAW_COLUMNS)

CLEANING_AUDIT_SQL = f"""
SELECT rows_before, empty_rows, rows_before - empty_rows - rows_after AS duplicates_removed, rows_after,
  CASE WHEN rows_before = 0 THEN 0.0 ELSE
    CAST(((rows_before - rows_after) * 20000 + rows_before) // (2 * rows_before) AS DOUBLE) / 100 END AS removed_percentage
FROM (
  SELECT (SELECT count(*) FROM collision_reports) AS rows_before,
    (SELECT count(*) FROM collision_reports WHERE {_ALL_NULL}) AS empty_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM collision_reports WHERE NOT ({_ALL_NULL}))) AS rows_after
)
"""

_FLAGGED_SQL = f"""
SELECT r.*,
  r.area_id IS NULL AS area_missing,
  coalesce(r.area_name IS NOT NULL AND a.area_id IS NOT NULL AND NOT list_contains(
    list_transform(list_prepend(a.area_name, coalesce(a.aliases, [])), lambda x: upper(x)),
    upper({strip_sql("r.area_name")})), false) AS area_name_conflict,
  r.area_id IS NOT NULL AND a.area_id IS NULL AS area_unknown,
  r.date_occurred IS NOT NULL AND {date_parse_sql(text_clean_sql("r.date_occurred"))} IS NULL AS date_invalid,
  r.date_occurred IS NULL AS date_missing,
  r.reporting_district IS NOT NULL AND d.district_id IS NULL AS district_unknown,
  r.latitude IS NULL OR r.longitude IS NULL OR (r.latitude = 0 AND r.longitude = 0) AS geocode_missing,
  coalesce(r.time_occurred < 0 OR r.time_occurred > 2359 OR r.time_occurred % 100 > 59, false) AS time_invalid,
  r.time_occurred IS NULL AS time_missing
FROM (SELECT * FROM collision_reports WHERE NOT ({_ALL_NULL})) r
LEFT JOIN area_directory a ON r.area_id = a.area_id
LEFT JOIN (SELECT DISTINCT district_id FROM district_directory) d ON r.reporting_district = d.district_id
"""

VALIDATE_REPORTS_SQL = f"""
SELECT rule, violations,
  CASE WHEN checked = 0 THEN 0.0 ELSE CAST((violations * 20000 + checked) // (2 * checked) AS DOUBLE) / 100 END AS percentage
FROM (
  UNPIVOT (SELECT count(*) AS checked,
    {", ".join(f"CAST(count(*) FILTER (WHERE {r}) AS BIGINT) AS {r}" for r in validation.RULES)}
    FROM ({_FLAGGED_SQL}))
  ON {", ".join(validation.RULES)} INTO NAME rule VALUE violations
)
ORDER BY rule
"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)}, failed_rules FROM (
  SELECT *, list_filter([{", ".join(f"CASE WHEN {r} THEN '{r}' END" for r in validation.RULES)}], lambda x: x IS NOT NULL) AS failed_rules
  FROM ({_FLAGGED_SQL})
) WHERE len(failed_rules) > 0
"""

AREA_SPELLINGS_SQL = f"""
SELECT s.area_name AS raw_name, s.n AS rows, k.canonical_name
FROM (
  SELECT area_name, count(*) AS n FROM collision_reports
  WHERE area_name IS NOT NULL GROUP BY area_name
) s
LEFT JOIN (
  SELECT upper({strip_sql("spelling")}) AS key, min(canonical_name) AS canonical_name FROM (
    SELECT area_name AS canonical_name, unnest(list_prepend(area_name, coalesce(aliases, []))) AS spelling
    FROM area_directory
  ) GROUP BY 1
) k ON upper({strip_sql("s.area_name")}) = k.key
ORDER BY rows DESC, raw_name
"""

"""The processed incident table every report builds on."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from roadlens.functions.text import clean_text
from roadlens.operators.cleaning import drop_empty_rows, normalize_text, row_keys, string_columns
from roadlens.operators.features import add_calendar_features
from roadlens.functions.dates import ISO_PATTERN, MDY_PATTERN
from roadlens.functions.text import UNICODE_SPACE_CLASS
from roadlens.schema import COLLISION_REPORTS, FEATURE_FIELDS, PROCESSED_COLUMNS, RAW_COLUMNS

FEATURE_COLUMNS = [f.name for f in FEATURE_FIELDS]


def clean_incidents(raw: DataFrame) -> DataFrame:
    """Default preprocessing of raw reports.

    Drops empty rows and exact copies (compared as stored), normalises text
    (strip Unicode whitespace, upper-case, blank becomes NULL) and adds
    ``occurred_date, hour, day_of_week (Monday = 1), month, year, is_rush``.

    The calendar features are pure functions of the raw columns, so they are
    computed once per raw row before the copy-removing shuffle and carried
    through it. Filters on features then run on the computed columns after
    the shuffle instead of repeating the date parsing below it.
    """
    features = with_features(raw)
    # One row per group of raw rows equal in every column (NULLs equal). The
    # features are equal within a group, so any value of each is the value;
    # features a report does not use are pruned away before the shuffle.
    distinct = features.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(
        *[F.any_value(c).alias(c) for c in FEATURE_COLUMNS]
    )
    return (
        distinct
        .transform(normalize_text, string_columns(raw))
        .select(*PROCESSED_COLUMNS)
    )


def with_features(raw: DataFrame) -> DataFrame:
    """The rows that are not empty, with calendar features."""
    dated = drop_empty_rows(raw).withColumn("_date_text", clean_text(F.col("date_occurred")))
    return add_calendar_features(dated, date_col="_date_text").drop("_date_text")


def incidents_to_count(raw: DataFrame) -> DataFrame:
    """The rows of :func:`clean_incidents`, for reports that use a few of the columns.

    Copies have the same report number, arrival time and hashes of the whole row. Unlike grouping
    columns, the values beside these are pruned when a report does not use them, so tasks hold and
    exchange narrow rows.
    """
    features = with_features(raw)
    same = [F.col("dr_number").alias("_number"), F.col("ingest_ts").alias("_arrived"), *row_keys(raw)]
    distinct = features.groupBy(*same).agg(*[F.any_value(c).alias(c) for c in PROCESSED_COLUMNS])
    return distinct.transform(normalize_text, string_columns(raw)).select(*PROCESSED_COLUMNS)


_WS = UNICODE_SPACE_CLASS


def text_clean_sql(expr: str) -> str:
    """DuckDB: strip Unicode whitespace, upper-case, blank to NULL."""
    return f"nullif(upper(regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')), '')"


def strip_sql(expr: str) -> str:
    """DuckDB: strip Unicode whitespace at both ends."""
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def date_parse_sql(expr: str) -> str:
    """DuckDB: the report-date rule (M/D/YYYY with optional time, or YYYY-MM-DD) as a DATE."""
    return (
        f"CAST(CASE WHEN regexp_matches({expr}, '{MDY_PATTERN}') "
        f"THEN try_strptime(regexp_extract({expr}, '^(\\d{{1,2}}/\\d{{1,2}}/\\d{{4}})', 1), '%m/%d/%Y') "
        f"WHEN regexp_matches({expr}, '{ISO_PATTERN}') THEN try_strptime({expr}, '%Y-%m-%d') END AS DATE)"
    )


def _normalized_sql(column: str) -> str:
    return f"{text_clean_sql(column)} AS {column}"


def _normalized_select_sql() -> str:
    parts = [_normalized_sql(c) if c in _STRING_COLUMNS else c for c in RAW_COLUMNS]
    return ",\n    ".join(parts)


_STRING_COLUMNS = {f.name for f in COLLISION_REPORTS.fields if f.dataType.simpleString() == "string"}

# DuckDB SQL for the processed incident table, used to check the Spark plan.
CLEAN_INCIDENTS_SQL = f"""
WITH nonempty AS (
  SELECT * FROM collision_reports
  WHERE NOT ({" AND ".join(f"{c} IS NULL" for c in RAW_COLUMNS)})
), distinct_rows AS (
  SELECT DISTINCT * FROM nonempty
), normalized AS (
  SELECT {_normalized_select_sql()}
  FROM distinct_rows
), dated AS (
  SELECT *, {date_parse_sql("date_occurred")} AS occurred_date
  FROM normalized
), timed AS (
  SELECT *,
    CAST(CASE
      WHEN time_occurred IS NOT NULL THEN least(greatest(floor(time_occurred / 100), 0), 23)
      WHEN occurred_date IS NOT NULL THEN 0
    END AS INTEGER) AS hour
  FROM dated
)
SELECT {", ".join(RAW_COLUMNS)}, occurred_date, hour,
  CAST(isodow(occurred_date) AS INTEGER) AS day_of_week,
  CAST(month(occurred_date) AS INTEGER) AS month,
  CAST(year(occurred_date) AS INTEGER) AS year,
  CAST(CASE WHEN hour IN (7, 8, 9, 16, 17, 18) THEN 1 ELSE 0 END AS INTEGER) AS is_rush
FROM timed
"""


def with_incidents(select_sql: str) -> str:
    """Wrap a query over ``incidents`` with the processed-incident definition."""
    return f"WITH incidents AS ({CLEAN_INCIDENTS_SQL})\n{select_sql}"

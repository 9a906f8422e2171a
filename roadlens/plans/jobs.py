"""Batch jobs: preprocessing, report files and exports.

Jobs read and write tables. Outputs go to versioned folders (see
:mod:`roadlens.sources.versioned`), so rerunning a job replaces what readers
see without deleting the earlier output. Side figures (null profile, cleaning
audit, rows written) are gathered with ``observe`` during the write, so a job
makes one pass over its input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.dates import (
    hour_from_hhmm,
    parse_report_date,
    rush_flag,
    weekday_sunday_first,
)
from roadlens.functions.numbers import ratio_half_up
from roadlens.operators import profiling
from roadlens.operators.cleaning import (
    clean_exact,
    drop_empty_rows,
    drop_exact_copies,
    drop_identifier_columns,
    empty_row,
    normalize_text_spaces_only,
)
from roadlens.operators.columns import location_column
from roadlens.operators.features import add_calendar_features
from roadlens.operators.frequency import count_by
from roadlens.plans import cube, flow, hours, locations, trends
from roadlens.plans.incidents import CLEAN_INCIDENTS_SQL, clean_incidents, date_parse_sql
from roadlens.schema import PROCESSED, RAW_COLUMNS
from roadlens.sources import feed, versioned

# CSV options that keep values exactly as they are, microseconds included.
CSV_OPTIONS = {
    "header": "true",
    # Quotes inside a field are doubled, as other CSV readers expect.
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


@dataclass
class PreprocessResult:
    """What a preprocessing run wrote and measured."""

    table_path: str
    null_profile: DataFrame
    cleaning_audit: DataFrame


def _audit_frame(spark: SparkSession, before: int, empty: int, after: int) -> DataFrame:
    removed = before - after
    pct = 0.0 if before == 0 else ((removed * 20000 + before) // (2 * before)) / 100.0
    return spark.createDataFrame(
        [(before, empty, before - empty - after, after, pct)],
        "rows_before bigint, empty_rows bigint, duplicates_removed bigint, rows_after bigint, "
        "removed_percentage double",
    )


def _null_profile_frame(spark: SparkSession, counts: dict, columns: list[str], total: int) -> DataFrame:
    rows = [
        (c, int(counts[f"_null_{i}"]))
        for i, c in enumerate(columns)
        if int(counts[f"_null_{i}"]) > 0 and total > 0
    ]
    df = spark.createDataFrame(rows, "column_name string, null_count bigint")
    return df.withColumn(
        "null_percentage", ratio_half_up(F.col("null_count"), F.lit(total), scale=2, factor=100)
    ).orderBy(F.col("null_count").desc(), "column_name")


def _input_metrics(raw: DataFrame) -> list:
    null_counts = [
        F.count_if(profiling.missing(f)).alias(f"_null_{i}") for i, f in enumerate(raw.schema.fields)
    ]
    return [F.count(F.lit(1)).alias("_rows"), F.count_if(empty_row(raw)).alias("_empty"), *null_counts]


def _observed(observation: Observation, df: DataFrame, metrics: list) -> dict:
    """Metrics gathered during the write; computed directly when the optimizer
    removed the observation (it does so for inputs it knows to be empty)."""
    try:
        return dict(observation.get)
    except Exception:
        return df.agg(*metrics).first().asDict()


def _run(raw: DataFrame, clean, output_path: str) -> PreprocessResult:
    spark = raw.sparkSession
    seen_in, seen_out = Observation("input"), Observation("output")
    in_metrics, out_metrics = _input_metrics(raw), [F.count(F.lit(1)).alias("_rows")]
    processed = clean(raw.observe(seen_in, *in_metrics))
    folder = versioned.write_version(processed.observe(seen_out, *out_metrics).write, output_path)
    got_in = _observed(seen_in, raw, in_metrics)
    got_out = _observed(seen_out, spark.read.parquet(folder), out_metrics)
    total = int(got_in["_rows"])
    return PreprocessResult(
        folder,
        _null_profile_frame(spark, got_in, raw.columns, total),
        _audit_frame(spark, total, int(got_in["_empty"]), int(got_out["_rows"])),
    )


def preprocess_job(raw: DataFrame, output_path: str) -> PreprocessResult:
    """Profile, clean (exact copies, then text), add calendar features and write Parquet.

    ``raw`` is the report table read with its declared schema. Returns the
    written version folder, the null profile of the input and the cleaning
    audit, all measured in the same pass as the write.
    """
    return _run(raw, clean_incidents, output_path)


def clean_normalized(raw: DataFrame) -> DataFrame:
    """Alternative cleaning: drop the report number, normalise text, then drop copies.

    Text is upper-cased and trimmed of U+0020 spaces only (tabs stay), the two
    date columns become midnight timestamps, and copies are removed after that,
    so reports that differed only in case or spaces merge. Weekdays start on
    Sunday (= 1).
    """
    rows = drop_identifier_columns(drop_empty_rows(raw))
    rows = normalize_text_spaces_only(rows)
    rows = rows.withColumns(
        {c: parse_report_date(F.col(c)).cast(T.TimestampNTZType()) for c in ("date_reported", "date_occurred")}
    )
    rows = drop_exact_copies(rows)
    d = F.col("date_occurred")
    hour = hour_from_hhmm(F.col("time_occurred"), d)
    return rows.withColumns(
        {
            "hour": hour,
            "day_of_week": weekday_sunday_first(d),
            "month": F.month(d).cast("int"),
            "year": F.year(d).cast("int"),
        }
    ).withColumn("is_rush", rush_flag(F.col("hour")))


def preprocess_job_normalized(raw: DataFrame, output_path: str) -> PreprocessResult:
    """Preprocessing with :func:`clean_normalized`; same outputs as :func:`preprocess_job`."""
    return _run(raw, clean_normalized, output_path)


def save_cleaned_table(raw: DataFrame, output_path: str) -> str:
    """Write the cleaned reports (before features) as Parquet; return the version folder."""
    return versioned.write_version(clean_exact(raw).write, output_path)


def export_csv(processed: DataFrame, output_path: str) -> str:
    """Write the processed table as CSV files with a header; return the version folder."""
    return versioned.write_version(processed.write.options(**CSV_OPTIONS), output_path, fmt="csv")


def read_exported_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export written by :func:`export_csv` with the processed schema."""
    return spark.read.schema(PROCESSED).options(**CSV_OPTIONS).csv(folder)


def csv_preprocess_job(lines: DataFrame, output_dir: str) -> DataFrame:
    """Preprocess raw CSV export lines and save the result as CSV, with side reports.

    Writes ``lines`` (all lines as parsed), ``quarantine`` (bad lines), ``null_profile``, ``cleaning_audit`` and ``processed``
    under ``output_dir`` and returns the processed table as read back. Missing text is
    the empty string there; missing numbers are null.
    """
    spark, base = lines.sparkSession, output_dir.rstrip("/")
    versioned.write_version(feed.parse_lines(lines).write, f"{base}/lines")
    rows, bad = feed.split_parsed(spark.read.parquet(f"{base}/lines"))
    versioned.write_version(bad.write, f"{base}/quarantine")
    versioned.write_version(rows.drop("file_name", "line_no").write, f"{base}/parsed")
    parsed = spark.read.parquet(f"{base}/parsed")
    versioned.write_version(profiling.null_profile(parsed).write, f"{base}/null_profile")
    versioned.write_version(profiling.cleaning_audit(parsed).write, f"{base}/cleaning_audit")
    processed = add_calendar_features(clean_exact(parsed, blanks="empty"))
    versioned.write_version(processed.write.options(**CSV_OPTIONS), f"{base}/processed", fmt="csv")
    # An empty field and a quoted empty one both mean missing text here.
    text = [f.name for f in processed.schema.fields if isinstance(f.dataType, T.StringType)]
    return spark.read.schema(processed.schema).options(**CSV_OPTIONS).csv(f"{base}/processed").fillna("", text)


# Text that means "missing" in CSV tables.
MISSING_TEXT = ("", "NA", "N/A", "NULL")


def csv_report_job(lines: DataFrame, output_dir: str) -> DataFrame:
    """From raw CSV export lines to five saved reports, by way of the processed CSV table.

    Each report is one CSV file with a header under ``output_dir/reports``; a failed write
    raises. Returns all their rows: the report's name, its grouping values and its count.
    Locations are the values of the table's first location column.
    """
    processed = csv_preprocess_job(lines, output_dir)
    text = [f.name for f in processed.schema.fields if isinstance(f.dataType, T.StringType)]
    incidents = processed.withColumns({c: F.when(~F.col(c).isin(*MISSING_TEXT), F.col(c)) for c in text})
    place, n = location_column(incidents), "incident_count"
    keys = [*dict.fromkeys([place, *cube.CUBE_KEYS])]
    base = count_by(incidents, keys).checkpoint()
    reports = {
        "hourly_distribution": hours.hourly_distribution(base, weight=n),
        "location_stats": locations.location_stats(base, place, weight=n),
        "flow_patterns": flow.flow_patterns(base, weight=n),
        "rush_hour_hotspots": locations.rush_hour_hotspots(base, weight=n),
        "monthly_trend": trends.monthly_trend(base, weight=n),
    }
    shown = {"hour": "int", "day_of_week": "int", "location": "string", "year": "int", "month": "int"}
    rows = None
    for name, report in reports.items():
        out = report.coalesce(1).write.options(**CSV_OPTIONS)
        versioned.write_version(out, f"{output_dir.rstrip('/')}/reports/{name}", fmt="csv")
        named = report.withColumnsRenamed({place: "location", "area_name": "location"})
        part = named.select(
            F.lit(name).alias("report"),
            *[(F.col(c) if c in named.columns else F.lit(None)).cast(kind).alias(c) for c, kind in shown.items()],
            n,
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows


# The five standard reports of the report job, in file order.
STANDARD_REPORTS = ("hour_ranking", "top_areas", "flow_matrix", "top_hotspots", "monthly_series")


def standard_reports(incident_cube: DataFrame) -> dict[str, DataFrame]:
    """The five standard reports, each summed from the shared base aggregate."""
    w = "incident_count"
    return {
        "hour_ranking": hours.hour_ranking(incident_cube, weight=w),
        "top_areas": locations.top_areas(incident_cube, weight=w),
        "flow_matrix": flow.flow_matrix(incident_cube, weight=w),
        "top_hotspots": locations.top_hotspots(incident_cube, weight=w),
        "monthly_series": trends.monthly_series(incident_cube, weight=w),
    }


def report_job(processed: DataFrame, output_dir: str) -> DataFrame:
    """Write the five standard reports as single CSV files with a header.

    The processed incidents are aggregated once into the base cube, which is
    checkpointed to the shared checkpoint folder (its size is bounded by areas
    x months x weekdays x hours, not by the number of incidents); each report
    is a re-sum of it. Each report is written as one part file in its own
    folder under ``output_dir/<report>/``. Returns one row per report with the
    rows written. A failed write raises.
    """
    spark = processed.sparkSession
    base = cube.report_cube(processed).checkpoint(eager=True)
    written = []
    for name, report in standard_reports(base).items():
        seen = Observation(name)
        out = report.coalesce(1).observe(seen, F.count(F.lit(1)).alias("rows"))
        versioned.write_version(out.write.options(**CSV_OPTIONS), f"{output_dir.rstrip('/')}/{name}", fmt="csv")
        written.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(written, "report string, row_count bigint")



# DuckDB SQL for the normalising preprocessing over the raw table.
PREPROCESS_NORMALIZED_SQL = f"""
SELECT date_reported, date_occurred, time_occurred, area_id, area_name, reporting_district,
  crime_code, crime_desc, mo_codes, victim_age, victim_sex, victim_descent, premise_code,
  premise_desc, address, cross_street, latitude, longitude, ingest_ts,
  CAST(CASE WHEN time_occurred IS NOT NULL THEN least(greatest(floor(time_occurred / 100), 0), 23)
    WHEN date_occurred IS NOT NULL THEN 0 END AS INTEGER) AS hour,
  CAST(dayofweek(date_occurred) + 1 AS INTEGER) AS day_of_week,
  CAST(month(date_occurred) AS INTEGER) AS month,
  CAST(year(date_occurred) AS INTEGER) AS year,
  CAST(CASE WHEN (CASE WHEN time_occurred IS NOT NULL THEN least(greatest(floor(time_occurred / 100), 0), 23)
    WHEN date_occurred IS NOT NULL THEN 0 END) IN (7, 8, 9, 16, 17, 18) THEN 1 ELSE 0 END AS INTEGER) AS is_rush
FROM (
  SELECT DISTINCT
    CAST({date_parse_sql("upper(trim(date_reported, ' '))")} AS TIMESTAMP) AS date_reported,
    CAST({date_parse_sql("upper(trim(date_occurred, ' '))")} AS TIMESTAMP) AS date_occurred,
    time_occurred, area_id, upper(trim(area_name, ' ')) AS area_name, reporting_district,
    crime_code, upper(trim(crime_desc, ' ')) AS crime_desc, upper(trim(mo_codes, ' ')) AS mo_codes,
    victim_age, upper(trim(victim_sex, ' ')) AS victim_sex,
    upper(trim(victim_descent, ' ')) AS victim_descent, premise_code,
    upper(trim(premise_desc, ' ')) AS premise_desc, upper(trim(address, ' ')) AS address,
    upper(trim(cross_street, ' ')) AS cross_street, latitude, longitude, ingest_ts
  FROM collision_reports
  WHERE NOT ({" AND ".join(f"{c} IS NULL" for c in RAW_COLUMNS)})
)
"""


def _report_count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"


# DuckDB SQL for the report job's returned rows: each report's row count.
REPORT_JOB_SQL = "WITH incidents AS (" + CLEAN_INCIDENTS_SQL + ")\n" + "\nUNION ALL\n".join(
    _report_count_sql(name, sql)
    for name, sql in (
        ("hour_ranking", hours.HOUR_RANKING_SQL),
        ("top_areas", locations.TOP_AREAS_SQL),
        ("flow_matrix", flow.FLOW_MATRIX_SQL),
        ("top_hotspots", locations.TOP_HOTSPOTS_SQL),
        ("monthly_series", trends.MONTHLY_SERIES_SQL),
    )
)

# DuckDB SQL for the cleaned table saved before feature derivation.
CLEANED_TABLE_SQL = f"SELECT {', '.join(RAW_COLUMNS)} FROM ({CLEAN_INCIDENTS_SQL})"

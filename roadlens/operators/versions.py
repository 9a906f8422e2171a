"""Current versions of re-filed reports: one row per report number.

A report can be re-filed: the same ``dr_number`` arrives again later with
corrected fields. The current version is the one with the greatest
``ingest_ts`` (a NULL arrival time counts as oldest); ties are broken by the
output values so the choice never depends on arrival order or partitioning.

Picking the version is one grouped ``min_by`` aggregate, which Spark combines
partially in every task, so a report number repeated many times costs no more
shuffle than one that appears once. Because the rule is associative, merging a
new batch into the current table gives the same table as computing it over all
rows at once, and merging the same batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.dates import hour_from_hhmm, parse_report_date
from roadlens.functions.text import clean_text, collapse_spaces

VERSION_COLUMNS = [
    "dr_number",
    "ingest_ts",
    "occurred_date",
    "hour",
    "area_id",
    "area_name",
    "address",
    "victim_age",
]

# Tie-break order between versions that arrived at the same time.
TIE_BREAK = ["area_id", "area_name", "address", "occurred_date", "hour", "victim_age"]


def version_rows(raw: DataFrame) -> DataFrame:
    """Raw reports with a report number, reduced to the current-version columns."""
    d = parse_report_date(clean_text(F.col("date_occurred")))
    return (
        raw.where(F.col("dr_number").isNotNull())
        .withColumn("occurred_date", d)
        .select(
            "dr_number",
            "ingest_ts",
            "occurred_date",
            hour_from_hhmm(F.col("time_occurred"), F.col("occurred_date")).alias("hour"),
            "area_id",
            clean_text(F.col("area_name")).alias("area_name"),
            clean_text(collapse_spaces(F.col("address"))).alias("address"),
            "victim_age",
        )
    )


def _preferences() -> list[Column]:
    parts: list[Column] = [
        F.col("ingest_ts").isNull(),
        # A difference of local times: the session's time zone plays no part.
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.col("ingest_ts"),
    ]
    for c in TIE_BREAK:
        parts += [F.col(c).isNull(), F.col(c)]
    return parts


def preference() -> Column:
    """Sort key: the smallest key is the current version."""
    return F.struct(*_preferences())


def current_version() -> Column:
    """Aggregate: a struct with the columns after ``dr_number`` of the current version.

    The sort key holds these columns, so each is kept once and not again as a value beside it.
    """
    return F.min(F.struct(*_preferences(), F.col("ingest_ts")))


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per ``dr_number``: its current version."""
    return (
        versions.groupBy("dr_number")
        .agg(current_version().alias("_v"))
        .select("dr_number", *[f"_v.{c}" for c in VERSION_COLUMNS[1:]])
    )


def version_history(versions: DataFrame) -> DataFrame:
    """Every version of each report with the period in which it was the current one.

    Rows that arrived at the same time are one version. The newest has no ``valid_to``.
    """
    value = F.struct(*[F.col(c) for c in VERSION_COLUMNS[2:]])
    in_order = Window.partitionBy("dr_number").orderBy(F.col("ingest_ts").asc_nulls_first())
    return (
        versions.groupBy("dr_number", "ingest_ts")
        .agg(F.min_by(value, preference()).alias("_v"))
        .select(
            "dr_number",
            F.row_number().over(in_order).alias("version_no"),
            F.col("ingest_ts").alias("valid_from"),
            F.lead("ingest_ts").over(in_order).alias("valid_to"),
            "_v.*",
        )
    )


def merge_versions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-reports table after merging a batch of version rows into it."""
    rows = batch if current is None else current.select(*VERSION_COLUMNS).unionByName(batch)
    return latest_versions(rows)

"""Field and reference-data validation of raw reports.

Each rule is a boolean column over the raw row and the directory entry of its
area and district; the directories are joined by key (small, broadcast by
Spark's size check). Rule counts are one aggregation pass; the quarantine keeps
every failing row with the sorted names of the rules it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.dates import parse_report_date
from roadlens.functions.numbers import percent_half_up
from roadlens.functions.text import clean_text, strip_unicode
from roadlens.operators.cleaning import drop_empty_rows
from roadlens.operators.projection import evaluate_once

# Rule names, in alphabetical order (the order of failed_rules lists).
RULES = (
    "area_missing",
    "area_name_conflict",
    "area_unknown",
    "date_invalid",
    "date_missing",
    "district_unknown",
    "geocode_missing",
    "time_invalid",
    "time_missing",
)


def _area_names(areas: DataFrame) -> DataFrame:
    names = F.array_union(
        F.array(F.upper(F.col("area_name"))),
        F.transform(F.coalesce(F.col("aliases"), F.array()), lambda a: F.upper(a)),
    )
    return areas.select(
        F.col("area_id").alias("_dir_area_id"), names.alias("_dir_names")
    )


def rule_columns(area_known: Column, dir_names: Column, district_known: Column) -> dict[str, Column]:
    """The validation rules as boolean columns over a raw row."""
    d = F.col("date_occurred")
    t = F.col("time_occurred")
    name_key = F.upper(strip_unicode(F.col("area_name")))
    lat, lon = F.col("latitude"), F.col("longitude")
    return {
        "date_missing": d.isNull(),
        "date_invalid": d.isNotNull() & parse_report_date(clean_text(d)).isNull(),
        "time_missing": t.isNull(),
        "time_invalid": t.isNotNull() & ((t < 0) | (t > 2359) | (t % 100 > 59)),
        "area_missing": F.col("area_id").isNull(),
        "area_unknown": F.col("area_id").isNotNull() & ~area_known,
        "area_name_conflict": F.col("area_name").isNotNull()
        & area_known
        & ~F.array_contains(dir_names, name_key),
        "district_unknown": F.col("reporting_district").isNotNull() & ~district_known,
        "geocode_missing": lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0)),
    }


def flag_rules(raw: DataFrame, areas: DataFrame, districts: DataFrame) -> DataFrame:
    """Non-empty raw rows with one boolean column per rule (``rule_<name>``)."""
    rows = drop_empty_rows(raw)
    dir_districts = districts.select(F.col("district_id").alias("_dir_district_id")).distinct()
    joined = rows.join(
        _area_names(areas),
        F.col("area_id") == F.col("_dir_area_id"),
        "left",
    ).join(dir_districts, F.col("reporting_district") == F.col("_dir_district_id"), "left")
    rules = rule_columns(
        F.col("_dir_area_id").isNotNull(),
        F.col("_dir_names"),
        F.col("_dir_district_id").isNotNull(),
    )
    return joined.withColumns({f"rule_{k}": F.coalesce(v, F.lit(False)) for k, v in rules.items()}).drop(
        "_dir_area_id", "_dir_names", "_dir_district_id"
    )


def failed_rules(flagged: DataFrame) -> Column:
    """Sorted names of the rules a flagged row breaks."""
    return F.array_compact(F.array(*[F.when(F.col(f"rule_{r}"), F.lit(r)) for r in RULES]))


def rule_counts(flagged: DataFrame) -> DataFrame:
    """One row per rule: violations and their share of the checked rows."""
    names = list(RULES)
    wide = flagged.agg(
        F.count(F.lit(1)).alias("_checked"),
        *[F.count_if(F.col(f"rule_{r}")).alias(r) for r in names],
    )
    return (
        wide.unpivot("_checked", names, "rule", "violations")
        .select(
            "rule",
            "violations",
            F.coalesce(percent_half_up(F.col("violations"), F.col("_checked")), F.lit(0.0)).alias(
                "percentage"
            ),
        )
        .orderBy("rule")
    )


def quarantine(flagged: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Rows that break at least one rule, with ``failed_rules``."""
    return (
        evaluate_once(flagged, failed_rules=failed_rules(flagged))
        .where(F.size("failed_rules") > 0)
        .select(*raw_columns, "failed_rules")
    )


def passing(flagged: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Rows that break no rule, as they came in."""
    any_failed = F.lit(False)
    for r in RULES:
        any_failed = any_failed | F.col(f"rule_{r}")
    return flagged.where(~any_failed).select(*raw_columns)

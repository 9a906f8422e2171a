"""Yearbook figures: subtotals in one pass, and distinct addresses of any period from daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Levels of the yearbook by the columns they sum over, as the bits of ``grouping_id`` say.
LEVELS = {0: "month", 1: "year", 3: "area", 7: "total"}
#: Logarithm of the sketch's registers: a standard error of 0.8 %.
SKETCH_SIZE = 14


def area_time_rollup(incidents: DataFrame) -> DataFrame:
    """Incidents and distinct addresses per area, year and month, with all subtotals.

    Columns: level, area_name, year, month, incident_count, distinct_addresses. Incidents are
    counted per address first, so the four levels are made from far fewer rows. ``level`` tells a
    subtotal's null from a real one. The total is there even without incidents.
    """
    keys = ["area_name", "year", "month"]
    counts = incidents.groupBy(*keys, "address").agg(F.count("*").alias("n"))
    # A row without incidents keeps the total alive; it shows at no other level.
    nothing = counts.sparkSession.range(1).select(*[F.lit(None).cast(counts.schema[c].dataType).alias(c) for c in [*keys, "address"]], F.lit(0).cast("long").alias("n"))
    levels = [keys[:n] for n in (3, 2, 1, 0)]
    summed = counts.unionByName(nothing).groupingSets(levels, *keys).agg(
        F.grouping_id().alias("id"), F.sum("n").alias("incident_count"), F.count_distinct("address").alias("distinct_addresses")
    )
    names = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])
    level = F.element_at(names, F.col("id").cast("int"))
    return summed.where("incident_count > 0 OR id = 7").select(
        level.alias("level"), *keys, "incident_count", "distinct_addresses"
    )


def daily_address_summaries(incidents: DataFrame) -> DataFrame:
    """One row per area and day: area_name, occurred_date, incident_count and the sketch ``addresses``."""
    return (
        incidents.where("area_name IS NOT NULL AND occurred_date IS NOT NULL")
        .groupBy("area_name", "occurred_date")
        .agg(F.count("*").alias("incident_count"), F.hll_sketch_agg("address", SKETCH_SIZE).alias("addresses"))
    )


def distinct_addresses(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Incidents and estimated distinct addresses of the ``months`` up to each observed month.

    Works on :func:`daily_address_summaries` alone. Days are merged into months once, and each
    month's sketch then counts for the periods that it lies in.
    """
    month = F.trunc("occurred_date", "month")
    monthly = summaries.groupBy("area_name", month.alias("month")).agg(
        F.sum("incident_count").alias("n"), F.hll_union_agg("addresses").alias("merged")
    )
    periods = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    moved = monthly.select("area_name", "month", "n", "merged", periods.alias("later"))
    return (
        moved.groupBy("area_name", F.add_months("month", F.col("later")).alias("last_month"))
        .agg(
            F.sum("n").alias("incident_count"),
            F.hll_sketch_estimate(F.hll_union_agg("merged")).alias("distinct_addresses"),
            F.min("later").alias("since"),
        )
        .where("since = 0")
        .select("area_name", F.year("last_month").alias("year"), F.month("last_month").alias("month"), "incident_count", "distinct_addresses")
    )


# DuckDB SQL for the yearbook table over the incidents.
AREA_TIME_ROLLUP_SQL = """
SELECT CASE grouping_id(area_name, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'area' ELSE 'total' END AS level,
  area_name, year, month, count(*) AS incident_count, count(DISTINCT address) AS distinct_addresses
FROM incidents GROUP BY ROLLUP (area_name, year, month)
"""

# DuckDB SQL for the exact numbers that the merged summaries estimate.
EXACT_ADDRESSES_SQL = """
SELECT m.area_name, m.year, m.month, count(*) AS incident_count, count(DISTINCT address) AS distinct_addresses
FROM (SELECT DISTINCT area_name, year, month FROM incidents WHERE area_name IS NOT NULL AND year IS NOT NULL) m
JOIN incidents i ON i.area_name = m.area_name AND m.year * 12 + m.month - i.year * 12 - i.month BETWEEN 0 AND 11
GROUP BY ALL
"""

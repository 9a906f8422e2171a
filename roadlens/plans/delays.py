"""Reporting delay (days from collision to filing) and distinct-count statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.dates import parse_report_date
from roadlens.operators.sketches import heavy_hitters
from roadlens.plans.incidents import date_parse_sql

# Percentiles of the delay report and the accuracy of its estimates.
DELAY_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000  # rank error at most 1/10000 of the rows
DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count sketch

# Heavy hitters: keys with at least 1% of rows, estimates off by at most 0.1%.
HEAVY_SUPPORT = 0.01
HEAVY_ERROR = 0.001


def with_delay(incidents: DataFrame) -> DataFrame:
    """Incidents with a known area, occurrence and filing date, plus ``delay_days``."""
    filed = parse_report_date(F.col("date_reported"))
    return (
        incidents.where(F.col("area_name").isNotNull())
        .withColumn("delay_days", F.datediff(filed, F.col("occurred_date")))
        .where(F.col("delay_days").isNotNull())
    )


def reporting_delay_stats(incidents: DataFrame) -> DataFrame:
    """Per area: reports, minimum, maximum and mean delay in days."""
    return (
        with_delay(incidents)
        .groupBy("area_name")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.min("delay_days").cast("int").alias("min_delay"),
            F.max("delay_days").cast("int").alias("max_delay"),
            F.avg("delay_days").alias("avg_delay"),
        )
        .orderBy("area_name")
    )


def delay_trend_by_area(incidents: DataFrame) -> DataFrame:
    """Exact median days from collision to filing and to arrival in the feed, per area and month.

    The median keeps each different number of days once with its count, so its memory does not
    grow with the incidents. It is null where no incident of the month has the date.
    """

    def median_days(until: Column) -> Column:
        return F.median(F.datediff(until, F.col("occurred_date")))

    return (
        incidents.where("area_name IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL")
        .groupBy("area_name", "year", "month")
        .agg(
            F.count("*").alias("incident_count"),
            median_days(parse_report_date(F.col("date_reported"))).alias("median_filing_delay"),
            median_days(F.col("ingest_ts").cast("date")).alias("median_feed_delay"),
        )
    )


def approx_delay_percentiles(incidents: DataFrame) -> DataFrame:
    """Per area: exact report count and approximate 50th, 90th and 99th delay percentiles.

    ``percentile_approx`` merges bounded-size quantile summaries built in each
    task, so an area holding a third of all reports costs no more memory than
    a small one.
    """
    q = F.percentile_approx("delay_days", list(DELAY_QUANTILES), QUANTILE_ACCURACY)
    return (
        with_delay(incidents)
        .groupBy("area_name")
        .agg(F.count(F.lit(1)).alias("reports"), q.alias("_q"))
        .select(
            "area_name",
            "reports",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
        .orderBy("area_name")
    )


def approx_distinct_addresses(incidents: DataFrame) -> DataFrame:
    """Per area: exact incident count and a HyperLogLog++ estimate of distinct addresses."""
    return (
        incidents.where(F.col("area_name").isNotNull())
        .groupBy("area_name")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.approx_count_distinct("address", DISTINCT_RSD).alias("distinct_addresses"),
        )
        .orderBy("area_name")
    )


def heavy_hitter_addresses(incidents: DataFrame) -> DataFrame:
    """Addresses holding at least 1% of incidents with a known address."""
    return heavy_hitters(incidents, "address", HEAVY_SUPPORT, HEAVY_ERROR)


REPORTING_DELAY_STATS_SQL = f"""
SELECT area_name, count(*) AS reports, CAST(min(delay_days) AS INTEGER) AS min_delay,
  CAST(max(delay_days) AS INTEGER) AS max_delay, avg(delay_days) AS avg_delay
FROM (
  SELECT area_name, datediff('day', occurred_date, {date_parse_sql("date_reported")}) AS delay_days
  FROM incidents WHERE area_name IS NOT NULL
) WHERE delay_days IS NOT NULL
GROUP BY area_name ORDER BY area_name
"""

# DuckDB SQL for the delay trend, over ``incidents``.
DELAY_TREND_BY_AREA_SQL = f"""
SELECT area_name, year, month, count(*) AS incident_count,
  median(date_diff('day', occurred_date, {date_parse_sql("date_reported")})) AS median_filing_delay,
  median(date_diff('day', occurred_date, CAST(ingest_ts AS DATE))) AS median_feed_delay
FROM incidents WHERE area_name IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3
"""

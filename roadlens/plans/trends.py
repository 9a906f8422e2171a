"""Calendar trends: monthly and yearly series, seasonality, smoothing, anomalies.

All series are keyed by calendar month or day, so after the first aggregation
their size is bounded by the calendar span of the data, not by its volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.dates import month_label
from roadlens.functions.numbers import ratio_half_up
from roadlens.operators.frequency import count_by

# Months in the trailing average window, and the z-score above which a day is anomalous.
TRAILING_MONTHS = 12
ANOMALY_SIGMAS = 3.0


def monthly_trend(incidents: DataFrame, weight: str | None = None) -> DataFrame:
    """Incidents per (year, month), newest first; undated incidents form one NULL group."""
    return count_by(incidents, ["year", "month"], weight=weight).orderBy(
        F.col("year").desc_nulls_last(), F.col("month").desc_nulls_last()
    )


def yearly_summary(incidents: DataFrame) -> DataFrame:
    """Incidents per year with the mean hour (rounded half up to 2 decimals), newest first."""
    return (
        incidents.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.sum("hour").alias("_hour_sum"),
            F.count("hour").alias("_hours"),
        )
        .withColumn("avg_hour", ratio_half_up(F.col("_hour_sum"), F.col("_hours")))
        .select("year", "incident_count", "avg_hour")
        .orderBy(F.col("year").desc_nulls_last())
    )


def _dated(incidents: DataFrame) -> DataFrame:
    return incidents.where(F.col("year").isNotNull() & F.col("month").isNotNull())


def monthly_series(incidents: DataFrame, weight: str | None = None) -> DataFrame:
    """Observed months with their count and a YYYY-MM label, oldest first."""
    return (
        count_by(_dated(incidents), ["year", "month"], weight=weight)
        .withColumn("year_month", month_label(F.col("year"), F.col("month")))
        .orderBy("year", "month")
    )


def series_stats(incidents: DataFrame) -> DataFrame:
    """One row summarising the monthly series; the earliest month wins a tie for the peak."""
    series = monthly_series(incidents)
    peak_key = F.struct(-F.col("incident_count"), F.col("year"), F.col("month"))
    return series.agg(
        F.count(F.lit(1)).alias("months"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("incident_count").alias("mean_per_month"),
        F.min_by("year_month", peak_key).alias("peak_year_month"),
        F.max("incident_count").alias("peak_count"),
    )


def month_of_year(incidents: DataFrame) -> DataFrame:
    """Incidents per calendar month (1-12) summed over all years."""
    return count_by(incidents.where(F.col("month").isNotNull()), ["month"]).orderBy("month")


def monthly_series_gapfilled(incidents: DataFrame) -> DataFrame:
    """Every month from the first to the last observed one, 0 where none.

    The month range is generated from the observed bounds (one row holding the
    sequence of month numbers, bounded by the calendar span) and left-joined
    with the observed counts.
    """
    counts = count_by(_dated(incidents), ["year", "month"]).withColumn(
        "_m", F.col("year") * 12 + F.col("month") - 1
    )
    months = counts.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("_m")
    )
    return (
        months.join(counts.select("_m", "incident_count"), "_m", "left")
        .select(
            F.floor(F.col("_m") / 12).cast("int").alias("year"),
            (F.col("_m") % 12 + 1).cast("int").alias("month"),
            F.coalesce("incident_count", F.lit(0)).alias("incident_count"),
            "_m",
        )
        .withColumn("year_month", month_label(F.col("year"), F.col("month")))
        .orderBy("_m")
        .select("year", "month", "year_month", "incident_count")
    )


def rolling_monthly_average(incidents: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Trailing ``months``-month mean of the gap-filled monthly series."""
    w = Window.orderBy("year", "month").rowsBetween(-(months - 1), Window.currentRow)
    return (
        monthly_series_gapfilled(incidents)
        .select(
            "year",
            "month",
            "incident_count",
            F.count(F.lit(1)).over(w).cast("int").alias("window_months"),
            F.avg("incident_count").over(w).alias("trailing_avg"),
        )
        .orderBy("year", "month")
    )


def year_over_year_by_area(incidents: DataFrame) -> DataFrame:
    """Incidents per (area, year) with the previous year's count and the change in percent."""
    known = incidents.where(F.col("area_name").isNotNull() & F.col("year").isNotNull())
    counts = count_by(known, ["area_name", "year"])
    w = Window.partitionBy("area_name").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("incident_count").over(w))
    return (
        counts.withColumn("previous_count", prev)
        .withColumn(
            "change_percentage",
            ratio_half_up(
                F.col("incident_count") - F.col("previous_count"),
                F.col("previous_count"),
                scale=2,
                factor=100,
            ),
        )
        .orderBy("area_name", "year")
    )


def anomalous_days(incidents: DataFrame, sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Days whose incident count exceeds the mean day by more than ``sigmas`` standard deviations."""
    daily = count_by(incidents.where(F.col("occurred_date").isNotNull()), ["occurred_date"])
    mean = daily.select(F.avg("incident_count")).scalar()
    sd = daily.select(F.stddev_pop("incident_count")).scalar()
    return (
        daily.where((sd > 0) & (F.col("incident_count") > mean + sigmas * sd))
        .withColumn("z_score", (F.col("incident_count") - mean) / sd)
        .orderBy("occurred_date")
    )


def _pct_signed_sql(num: str, den: str) -> str:
    return f"sign({num}) * CAST((abs({num}) * 20000 + {den}) // (2 * {den}) AS DOUBLE) / 100"


MONTHLY_TREND_SQL = """
SELECT year, month, count(*) AS incident_count FROM incidents GROUP BY year, month
ORDER BY year DESC NULLS LAST, month DESC NULLS LAST
"""

YEARLY_SUMMARY_SQL = """
SELECT year, count(*) AS incident_count,
  CASE WHEN count(hour) > 0 THEN
    CAST((sum(hour) * 200 + count(hour)) // (2 * count(hour)) AS DOUBLE) / 100 END AS avg_hour
FROM incidents GROUP BY year ORDER BY year DESC NULLS LAST
"""

MONTHLY_SERIES_SQL = """
SELECT year, month, count(*) AS incident_count,
  CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS year_month
FROM incidents WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY year, month ORDER BY year, month
"""

SERIES_STATS_SQL = f"""
SELECT count(*) AS months, min(year) AS first_year, max(year) AS last_year,
  avg(incident_count) AS mean_per_month,
  arg_min(year_month, (-incident_count, year, month)) AS peak_year_month,
  max(incident_count) AS peak_count
FROM ({MONTHLY_SERIES_SQL})
"""

MONTH_OF_YEAR_SQL = """
SELECT month, count(*) AS incident_count FROM incidents WHERE month IS NOT NULL
GROUP BY month ORDER BY month
"""

MONTHLY_SERIES_GAPFILLED_SQL = """
SELECT CAST(r.m // 12 AS INTEGER) AS year, CAST(r.m % 12 + 1 AS INTEGER) AS month,
  CAST(r.m // 12 AS VARCHAR) || '-' || lpad(CAST(r.m % 12 + 1 AS VARCHAR), 2, '0') AS year_month,
  CAST(coalesce(c.n, 0) AS BIGINT) AS incident_count
FROM (
  SELECT unnest(range(min(m), max(m) + 1)) AS m FROM (
    SELECT year * 12 + month - 1 AS m FROM incidents WHERE year IS NOT NULL AND month IS NOT NULL
  ) HAVING count(*) > 0
) r LEFT JOIN (
  SELECT year * 12 + month - 1 AS m, count(*) AS n FROM incidents
  WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY 1
) c ON r.m = c.m
ORDER BY r.m
"""

ROLLING_MONTHLY_AVERAGE_SQL = f"""
SELECT year, month, incident_count,
  CAST(count(*) OVER w AS INTEGER) AS window_months,
  avg(incident_count) OVER w AS trailing_avg
FROM ({MONTHLY_SERIES_GAPFILLED_SQL})
WINDOW w AS (ORDER BY year, month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
ORDER BY year, month
"""

YEAR_OVER_YEAR_BY_AREA_SQL = f"""
SELECT a.area_name, a.year, a.incident_count, b.incident_count AS previous_count,
  CASE WHEN b.incident_count IS NOT NULL THEN
    {_pct_signed_sql("(a.incident_count - b.incident_count)", "b.incident_count")} END AS change_percentage
FROM (SELECT area_name, year, count(*) AS incident_count FROM incidents
      WHERE area_name IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2) a
LEFT JOIN (SELECT area_name, year, count(*) AS incident_count FROM incidents
      WHERE area_name IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2) b
  ON a.area_name = b.area_name AND b.year = a.year - 1
ORDER BY a.area_name, a.year
"""

ANOMALOUS_DAYS_SQL = """
SELECT occurred_date, incident_count, (incident_count - m) / sd AS z_score
FROM (SELECT occurred_date, count(*) AS incident_count FROM incidents
      WHERE occurred_date IS NOT NULL GROUP BY 1) d,
  (SELECT avg(incident_count) AS m, stddev_pop(incident_count) AS sd
   FROM (SELECT count(*) AS incident_count FROM incidents
         WHERE occurred_date IS NOT NULL GROUP BY occurred_date)) s
WHERE sd > 0 AND incident_count > m + 3 * sd
ORDER BY occurred_date
"""

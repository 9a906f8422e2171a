"""Drift of the feed: how far each column's mix of values moves from month to month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.numbers import percent_half_up

CHECKED_COLUMNS = ("area_name", "crime_code", "victim_sex", "victim_descent", "premise_code")


def feed_drift(incidents: DataFrame, columns: Sequence[str] = CHECKED_COLUMNS) -> DataFrame:
    """Per column and arrival month: column_name, year, month, missing_percentage, drift.

    ``drift`` is half the sum of the changes in each value's share since the month before: 0 for
    the same mix, 1 for no value in common, null where that month has no incidents. A null counts
    as a value. Incidents are counted by value first; only these counts are compared, each
    entering its own month and the next one.
    """
    values = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    counts = (
        incidents.where(F.col("ingest_ts").isNotNull())
        .select(F.trunc(F.col("ingest_ts").cast("date"), "month").alias("arrived"), F.inline(F.array(*values)))
        .groupBy("column_name", "arrived", "value")
        .agg(F.count("*").alias("n"))
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("column_name", "arrived"))
    this_month = F.struct("arrived", "n", F.col("share").alias("now"), F.lit(0.0).alias("before"))
    next_month = F.struct(
        F.add_months("arrived", 1).alias("arrived"),
        F.lit(0).cast("long").alias("n"),
        F.lit(0.0).alias("now"),
        F.col("share").alias("before"),
    )
    by_value = (
        counts.withColumn("share", share)
        .select("column_name", "value", F.inline(F.array(this_month, next_month)))
        .groupBy("column_name", "arrived", "value")
        .agg(*[F.sum(c).alias(c) for c in ("n", "now", "before")])
    )
    return (
        by_value.groupBy("column_name", "arrived")
        .agg(
            F.sum("n").alias("total"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
            F.when(F.sum("before") > 0, F.sum(F.abs(F.col("now") - F.col("before"))) / 2).alias("drift"),
        )
        .where("total > 0")
        .select(
            "column_name",
            F.year("arrived").alias("year"),
            F.month("arrived").alias("month"),
            percent_half_up(F.col("missing"), F.col("total")).alias("missing_percentage"),
            "drift",
        )
    )


_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, date_trunc('month', ingest_ts) AS arrived, CAST({c} AS VARCHAR) AS value FROM incidents"
    for c in CHECKED_COLUMNS
)

# DuckDB SQL for the drift of each column, comparing neighbouring months by a full join.
FEED_DRIFT_SQL = f"""
SELECT * FROM (
  WITH counts AS (
    SELECT column_name, arrived, value, count(*) AS n FROM ({_VALUES_SQL}) WHERE arrived IS NOT NULL GROUP BY ALL
  ), totals AS (
    SELECT column_name, arrived, sum(n) AS total, coalesce(sum(n) FILTER (value IS NULL), 0) AS missing
    FROM counts GROUP BY ALL
  ), shares AS (
    SELECT column_name, arrived, coalesce(value, '(null)') AS value, n / total AS share
    FROM counts JOIN totals USING (column_name, arrived)
  ), moves AS (
    SELECT column_name, arrived, sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS drift
    FROM shares a
    FULL JOIN (SELECT column_name, arrived + INTERVAL 1 MONTH AS arrived, value, share FROM shares) b
      USING (column_name, arrived, value)
    GROUP BY ALL
  )
  SELECT t.column_name, CAST(year(t.arrived) AS INTEGER) AS year, CAST(month(t.arrived) AS INTEGER) AS month,
    CAST((20000 * t.missing + t.total) // (2 * t.total) AS DOUBLE) / 100 AS missing_percentage,
    CASE WHEN p.total > 0 THEN drift END AS drift
  FROM totals t
  JOIN moves m ON m.column_name = t.column_name AND m.arrived = t.arrived
  LEFT JOIN totals p ON p.column_name = t.column_name AND p.arrived + INTERVAL 1 MONTH = t.arrived
)
"""

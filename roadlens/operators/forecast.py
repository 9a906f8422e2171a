"""Monthly incident forecasts per area: linear trend plus month-of-year effect.

For each area the monthly series runs from its first to its last observed
month, with 0 for months without incidents. A least-squares line is fitted
from the five sums (n, sum t, sum y, sum t^2, sum t*y), which Spark computes
as one grouped aggregate; the mean residual of each calendar month is the
seasonal effect. Every step is an aggregate over areas x months, so its cost
does not grow with the number of incidents once the monthly counts exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.dates import month_label
from roadlens.operators.frequency import count_by

# Months to forecast after the last observed month.
HORIZON = 3


def area_month_series(incidents: DataFrame, key: str = "area_name") -> DataFrame:
    """Gap-filled monthly counts per ``key``: ``key, m, incident_count`` (m = year * 12 + month - 1)."""
    dated = incidents.where(F.col(key).isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
    counts = count_by(dated.withColumn("m", F.col("year") * 12 + F.col("month") - 1), [key, "m"])
    spans = counts.groupBy(key).agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    months = spans.select(key, F.explode(F.sequence("lo", "hi")).alias("m"))
    return months.join(counts, [key, "m"], "left").select(
        key, "m", F.coalesce("incident_count", F.lit(0)).alias("incident_count")
    )


def fit_trend_seasonal(series: DataFrame, key: str = "area_name") -> tuple[DataFrame, DataFrame]:
    """Per-key line (``a``, ``b``, ``m0``, ``months``) and per-key, per-calendar-month effect ``s``."""
    t = F.col("m") - F.col("m0")
    y = F.col("incident_count").cast("double")
    with_t = series.join(series.groupBy(key).agg(F.min("m").alias("m0")), key)
    sums = with_t.groupBy(key, "m0").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(t).cast("double").alias("st"),
        F.sum(y).alias("sy"),
        F.sum(t * t).cast("double").alias("stt"),
        F.sum(t * y).alias("sty"),
    )
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    b = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(0.0)
    lines = sums.withColumn("b", b).select(
        key,
        "m0",
        F.col("n").alias("months"),
        "b",
        ((F.col("sy") - F.col("b") * F.col("st")) / F.col("n")).alias("a"),
    )
    resid = with_t.join(lines.select(key, "a", "b"), key).select(
        key,
        (F.col("m") % 12).alias("moy"),
        (y - (F.col("a") + F.col("b") * t)).alias("r"),
    )
    seasonal = resid.groupBy(key, "moy").agg(F.avg("r").alias("s"))
    return lines, seasonal


def forecast_counts(incidents: DataFrame, horizon: int = HORIZON, key: str = "area_name") -> DataFrame:
    """Forecasts for the ``horizon`` months after the last month observed in the data.

    Returns ``key, year, month, year_month, forecast, history_months``;
    forecasts are clipped at 0.
    """
    # The series (areas x months, bounded by the calendar) feeds the fit, the
    # residuals and the horizon; checkpointing it to the shared checkpoint
    # folder computes it once and cuts the lineage back to the incidents.
    series = area_month_series(incidents, key).checkpoint(eager=True)
    lines, seasonal = fit_trend_seasonal(series, key)
    last = series.select(F.max("m")).scalar()
    ahead = lines.select(
        "*", F.explode(F.sequence(last + 1, last + horizon)).alias("m")
    ).withColumn("moy", F.col("m") % 12)
    predicted = ahead.join(seasonal, [key, "moy"], "left").select(
        key,
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        F.greatest(
            F.lit(0.0),
            F.col("a") + F.col("b") * (F.col("m") - F.col("m0")) + F.coalesce("s", F.lit(0.0)),
        ).alias("forecast"),
        F.col("months").alias("history_months"),
    )
    return predicted.withColumn("year_month", month_label(F.col("year"), F.col("month"))).select(
        key, "year", "month", "year_month", "forecast", "history_months"
    ).orderBy(key, "year", "month")

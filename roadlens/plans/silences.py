"""Areas that fall silent: no report for much longer than usual, a sign of a broken delivery.

An area's arrivals are its different arrival times. Its usual gap at an arrival is the mean gap
between its arrivals up to then, which follows from the first arrival and their number alone. So
a few values per area are all that one batch of arrivals has to hand to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: An area is silent once it has sent nothing for more than this many usual gaps.
USUAL_GAPS = 5

SILENCE_SCHEMA = (
    "area_id int, silent_from timestamp_ntz, resumed_at timestamp_ntz, usual_gap_seconds double, "
    "arrivals long, first_arrival timestamp_ntz"
)


def _micros(time: Column) -> Column:
    """Microseconds since 1970 on the local clock; the session's time zone plays no part."""
    minutes = (F.unix_date(time.cast("date")).cast("long") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")


def _too_long(until: Column) -> Column:
    """Whether more than :data:`USUAL_GAPS` usual gaps lie between ``silent_from`` and ``until``, exactly."""
    start = _micros(F.col("silent_from"))
    waited = (_micros(until) - start).cast("decimal(19,0)") * (F.col("arrivals") - 1).cast("decimal(18,0)")
    return (F.col("arrivals") > 1) & (waited > USUAL_GAPS * (start - _micros(F.col("first_arrival"))))


def last_arrivals(found: DataFrame) -> DataFrame:
    """Each area's newest arrival among the rows of :func:`find_silences`, as they are."""
    values = F.struct(*[c for c in found.columns if c != "area_id"])
    return (
        found.where("resumed_at IS NULL").groupBy("area_id").agg(F.max_by(values, "silent_from").alias("_last"))
    ).select("area_id", "_last.*")


def find_silences(reports: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Silences that ended within ``reports``, and each area's last arrival with no ``resumed_at``.

    ``known`` holds the last arrivals of the batches before; anything not newer is a copy.
    Arrivals are numbered within each day, after those of the days before, so that no task has
    to take all arrivals of one area.
    """
    at = F.col("silent_from")
    times = reports.select("area_id", F.col("ingest_ts").alias("silent_from")).dropna().distinct()
    earlier, begun = F.lit(0), F.lit(None).cast("timestamp_ntz")
    if known is not None:
        last = known.select("area_id", F.col("silent_from").alias("last"), F.col("arrivals").alias("n"), "first_arrival")
        fresh = times.join(last, "area_id", "left").where(F.col("last").isNull() | (at > F.col("last")))
        times = fresh.select("area_id", "silent_from").unionByName(known.select("area_id", "silent_from"))
        earlier, begun = F.coalesce(F.col("n") - 1, F.lit(0)), F.col("first_arrival")
    times = times.withColumn("day", at.cast("date"))
    by_day = Window.partitionBy("area_id").orderBy("day")
    days = times.groupBy("area_id", "day").agg(F.count("*").alias("day_n"), F.min("silent_from").alias("day_first"))
    if known is not None:
        days = days.join(last, "area_id", "left")
    days = days.select(
        "area_id",
        "day",
        (earlier + F.sum("day_n").over(by_day) - F.col("day_n")).alias("before"),
        F.lead("day_first").over(by_day).alias("next_day"),
        F.coalesce(begun, F.first("day_first").over(by_day)).alias("first_arrival"),
    )
    in_day = Window.partitionBy("area_id", "day").orderBy("silent_from")
    usual = (_micros(at) - _micros(F.col("first_arrival"))) / (F.col("arrivals") - 1) / 1_000_000
    return (
        times.join(days, ["area_id", "day"])
        .withColumn("arrivals", F.col("before") + F.row_number().over(in_day))
        .withColumn("resumed_at", F.coalesce(F.lead("silent_from").over(in_day), F.col("next_day")))
        .where(F.col("resumed_at").isNull() | _too_long(F.col("resumed_at")))
        .withColumn("usual_gap_seconds", F.when(F.col("arrivals") > 1, usual))
        .select("area_id", "silent_from", "resumed_at", "usual_gap_seconds", "arrivals", "first_arrival")
    )


def silent_areas(found: DataFrame) -> DataFrame:
    """All silences so far: area_id, silent_from, resumed_at, usual_gap_seconds.

    One that still lasts has no ``resumed_at``; it is measured against the newest arrival of any area.
    """
    newest = F.max("silent_from").over(Window.partitionBy())
    lasting = last_arrivals(found).withColumn("newest", newest).where(_too_long(F.col("newest")))
    columns = ["area_id", "silent_from", "resumed_at", "usual_gap_seconds"]
    return found.where("resumed_at IS NOT NULL").select(*columns).unionByName(lasting.select(*columns))


# DuckDB SQL for the silences over the whole report table.
SILENT_AREAS_SQL = f"""
SELECT area_id, silent_from, resumed_at,
  (epoch_us(silent_from) - epoch_us(first_arrival)) / (arrivals - 1) / 1e6 AS usual_gap_seconds
FROM (
  SELECT area_id, ingest_ts AS silent_from, lead(ingest_ts) OVER by_arrival AS resumed_at,
    min(ingest_ts) OVER by_arrival AS first_arrival, row_number() OVER by_arrival AS arrivals,
    max(ingest_ts) OVER () AS newest
  FROM (SELECT DISTINCT area_id, ingest_ts FROM collision_reports WHERE area_id IS NOT NULL AND ingest_ts IS NOT NULL)
  WINDOW by_arrival AS (PARTITION BY area_id ORDER BY ingest_ts)
)
WHERE arrivals > 1 AND CAST(epoch_us(coalesce(resumed_at, newest)) - epoch_us(silent_from) AS HUGEINT) * (arrivals - 1)
  > {USUAL_GAPS} * (epoch_us(silent_from) - epoch_us(first_arrival))
"""

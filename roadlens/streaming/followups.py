"""Collisions that follow another one nearby, kept current as reports arrive.

Reports come late and are re-filed with another time or place, so a match found once may
have to be withdrawn. Two change logs hold signed rows (1: holds from now on, -1: no longer):

* ``places``: minute and place of the current version of each report;
* ``matches``: pairs of reports of which one follows the other.

A batch compares only the places that it changes with the places of the same years, and
appends the matches won and lost. The sum of all changes is what holds now, whatever
the order in which reports arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.dates import parse_report_date
from roadlens.functions.text import clean_text
from roadlens.plans.followups import FOLLOWING_MINUTES, count_followed, following_pairs, placed_versions
from roadlens.streaming import changelog

_VERSION = "dr_number bigint, ingest_ts timestamp_ntz, minute bigint, lat double, lon double"
PLACES = f"{_VERSION}, year int, change bigint"
MATCHES = "dr_number bigint, earlier_dr_number bigint, gap bigint, change bigint"

VERSION_COLUMNS = ["dr_number", "ingest_ts", "minute", "lat", "lon"]
PLACE_COLUMNS = ["dr_number", "minute", "lat", "lon"]


def _log(spark: SparkSession, table: str, schema: str) -> DataFrame:
    return changelog.read_changes(spark, table, spark.createDataFrame([], schema).schema)


def _sum_of_changes(changes: DataFrame, columns: list[str]) -> DataFrame:
    """What the changes come to: rows that cancel each other out are gone."""
    return changes.groupBy(*columns).agg(F.sum("change").alias("change")).where("change <> 0")


def _year(minute: Column) -> Column:
    return F.year(F.date_from_unix_date(F.floor(minute / 1440).cast("int")))


def changed_versions(arrived: DataFrame, places: DataFrame) -> DataFrame:
    """Versions that become current with the rows ``arrived`` (1) and those they replace (-1)."""
    known = _sum_of_changes(places.join(arrived, "dr_number", "left_semi"), VERSION_COLUMNS)
    versions = (
        known.unionByName(arrived.withColumn("change", F.lit(0).cast("long")))
        .groupBy(*VERSION_COLUMNS)
        .agg(F.max("change").alias("known"))
    )
    newest = versions.groupBy("dr_number").agg(F.max("ingest_ts").alias("newest"))
    is_current = F.col("ingest_ts").eqNullSafe(F.col("newest")).cast("long")
    return (
        versions.join(newest, "dr_number")
        .withColumn("change", is_current - F.col("known"))
        .where("change <> 0")
        .select(*VERSION_COLUMNS, _year(F.col("minute")).alias("year"), "change")
    )


def changed_matches(moved: DataFrame, places: DataFrame) -> DataFrame:
    """Matches won (1) and lost (-1) with the changes ``moved``.

    ``places`` tells of each place how often it was current ``before`` them and ``after`` them.
    Only the few rows of ``moved`` are copied to the cells around them, once for both directions.
    A match can be won and lost in one batch; the two rows cancel each other out when read.
    """
    pairs = following_pairs(places, moved, least=-FOLLOWING_MINUTES)
    place, other, gap = F.col("dr_number"), F.col("earlier_dr_number"), F.col("gap")
    return pairs.where(((gap > 0) & (F.col("before") != 0)) | ((gap < 0) & (F.col("after") != 0))).select(
        F.when(gap > 0, place).otherwise(other).alias("dr_number"),
        F.when(gap > 0, other).otherwise(place).alias("earlier_dr_number"),
        F.abs(gap).alias("gap"),
        F.col("earlier_change").alias("change"),
    )


def update_matches(reports: DataFrame, batch_id: int, table: str) -> None:
    """Take one batch of raw reports into the logs under ``table``.

    A batch that runs again after a failure reads the logs as they were before it, and
    a log that already has its rows does not get them twice.
    """
    spark = reports.sparkSession
    day = parse_report_date(clean_text(F.col("date_occurred")))
    arrived = placed_versions(reports.withColumn("occurred_date", day))
    changes = changed_versions(arrived, _log(spark, f"{table}/places", PLACES).where(F.col("_epoch") < batch_id))
    # In order of time, so that a scan for some years skips the rest of the file.
    changelog.write_changes(f"{table}/places")(changes.sort("minute"), batch_id)

    places = _log(spark, f"{table}/places", PLACES).where((F.col("_epoch") <= batch_id) & F.col("minute").isNotNull())
    changed = places.where(F.col("_epoch") == batch_id)
    reach = F.array(*[_year(F.col("minute") + shift) for shift in (-FOLLOWING_MINUTES, FOLLOWING_MINUTES)])
    years = [row[0] for row in changed.select(F.explode(reach)).distinct().collect()]
    earlier_change = F.when(F.col("_epoch") < batch_id, F.col("change")).otherwise(0)
    near = (
        places.where(F.col("year").isin(years))
        .groupBy(*PLACE_COLUMNS)
        .agg(F.sum(earlier_change).alias("before"), F.sum("change").alias("after"))
    )
    matches = changed_matches(_sum_of_changes(changed, PLACE_COLUMNS), near)
    changelog.write_changes(f"{table}/matches")(matches, batch_id)


def read_matches(spark: SparkSession, table: str) -> DataFrame:
    """The reports that follow others, by all reports so far."""
    # Matches of a report come together once, for both the sum and the counts.
    changes = _log(spark, f"{table}/matches", MATCHES).repartition("dr_number")
    return count_followed(_sum_of_changes(changes, ["dr_number", "earlier_dr_number", "gap"]))

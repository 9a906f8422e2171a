"""One table of current reports from two sources: the live feed and raw CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.versions import latest_versions, version_rows
from roadlens.sources import feed, versioned

MERGED_COLUMNS = ["occurred_date", "hour", "area_id", "area_name", "address", "victim_age"]
_EXPORTED = ["date_occurred", "time_occurred", "area_id", "area_name", "address", "victim_age"]


def last_exported(parsed: DataFrame) -> DataFrame:
    """One row per report number of parsed export lines: that of the greatest ``line_id``."""
    newest = (
        parsed.where("reason IS NULL AND dr_number IS NOT NULL")
        .groupBy("dr_number")
        .agg(F.max_by(F.struct(*_EXPORTED), "line_id").alias("_line"))
    )
    return version_rows(newest.select("dr_number", "_line.*", F.lit(None).cast("timestamp_ntz").alias("ingest_ts")))


def merge_sources(raw: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every report number once, with its ``source``: ``feed`` if the live feed has it, else ``export``.

    Both sides are reduced to one row per number, which leaves them partitioned by it, so the
    join moves no data again.
    """

    def side(source: str, rows: DataFrame) -> DataFrame:
        return rows.select("dr_number", F.struct(F.lit(source).alias("source"), *MERGED_COLUMNS).alias(source))

    current = side("feed", latest_versions(version_rows(raw)))
    both = current.join(side("export", last_exported(parsed)), "dr_number", "full_outer")
    return both.select("dr_number", F.coalesce("feed", "export").alias("_row")).select("dr_number", "_row.*")


def merge_exports(raw: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Merge raw export lines and the live feed; return the table of current reports.

    Writes ``lines`` (as parsed), ``quarantine`` (bad lines with file and line number) and
    ``reports`` under ``output_dir``, each replacing what an earlier run left there.
    """
    spark, base = raw.sparkSession, output_dir.rstrip("/")
    versioned.write_version(feed.parse_lines(lines, "line_id").write, f"{base}/lines")
    parsed = spark.read.parquet(f"{base}/lines")
    versioned.write_version(feed.split_parsed(parsed)[1].write, f"{base}/quarantine")
    return spark.read.parquet(versioned.write_version(merge_sources(raw, parsed).write, f"{base}/reports"))

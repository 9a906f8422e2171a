"""Streaming jobs: ingest, running counts, live reports, current versions, export files.

Every ``start_*`` function starts a query and returns its ``StreamingQuery``;
``trigger`` is passed to ``DataStreamWriter.trigger`` (by default
``availableNow``: process what has landed, then stop). The matching ``read_*``
function reads the job's output table as a batch DataFrame. Progress lives in
``checkpoint``; restarting with the same checkpoint resumes where the last run
committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions.dates import hour_from_hhmm, parse_report_date
from roadlens.functions.text import clean_text
from roadlens.operators.cleaning import drop_empty_rows, row_digest
from roadlens.operators.frequency import busiest_first, total_of, with_percentage
from roadlens.operators.versions import latest_versions, version_rows
from roadlens.plans import silences
from roadlens.schema import PROCESSED
from roadlens.sources import feed, versioned
from roadlens.streaming import changelog, followups
from roadlens.streaming.sources import (
    feed_line_stream,
    processed_stream,
    report_stream,
)

AVAILABLE_NOW = {"availableNow": True}

# How far behind the newest occurrence time a report may arrive and still count.
LATENESS = "30 days"

# What the daily counts are kept by.
DAILY_KEYS = ["occurred_date", "area_name"]

# Settings of streaming queries. Inferring constraints through the streaming
# de-duplication and the wide cleaning projections grows combinatorially, so
# streams are planned without it. State is kept on disk, because it remembers
# every report. Its rows are not counted, which would look up every key once more.
STREAM_SESSION_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start(spark: SparkSession, writer, trigger: dict | None, checkpoint: str) -> StreamingQuery:
    """Start a query; the stream runs in its own copy of the session settings.

    A streaming query copies the session's settings when it starts, so
    :data:`STREAM_SESSION_CONF` is applied for the start only and the caller's
    session is restored afterwards.
    """
    saved = {k: spark.conf.get(k, None) for k in STREAM_SESSION_CONF}
    for k, v in STREAM_SESSION_CONF.items():
        spark.conf.set(k, v)
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append cleaned reports to the processed table as report files land.

    Exact copies are dropped even when they arrive in a later batch than their
    original. The Parquet file sink commits each batch's files in its own log,
    so readers never see a half-written batch.
    """
    rows = processed_stream(report_stream(spark, landing, files_per_batch))
    return _start(spark, rows.writeStream.format("parquet").outputMode("append").option("path", table), trigger, checkpoint)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(PROCESSED).parquet(table)


def start_daily_area_counts(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep incident counts per (occurred_date, area_name) current; late reports count on their day.

    The count state holds one row per day and area, which grows with the
    calendar, not with the number of reports.
    """
    rows = processed_stream(report_stream(spark, landing, files_per_batch))
    counts = (
        rows.where(F.col("occurred_date").isNotNull() & F.col("area_name").isNotNull())
        .groupBy(*DAILY_KEYS)
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog.write_changes(table, DAILY_KEYS))
    return _start(spark, writer, trigger, checkpoint)


def read_daily_area_counts(spark: SparkSession, table: str) -> DataFrame:
    schema = "occurred_date date, area_name string, incident_count bigint"
    changes = changelog.read_changes(spark, table, spark.createDataFrame([], schema).schema)
    return changelog.current(changes, DAILY_KEYS)


def start_hourly_distribution(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep per-hour incident counts current; the shares are computed when read."""
    rows = processed_stream(report_stream(spark, landing, files_per_batch))
    counts = rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("incident_count"), F.count("hour").alias("timed_count")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog.write_changes(table, ["hour"]))
    return _start(spark, writer, trigger, checkpoint)


def read_hourly_distribution(spark: SparkSession, table: str) -> DataFrame:
    """The hourly distribution report from the live counts."""
    schema = "hour int, incident_count bigint, timed_count bigint"
    changes = changelog.read_changes(spark, table, spark.createDataFrame([], schema).schema)
    counts = changelog.current(changes, ["hour"])
    return (
        with_percentage(counts, total_of(counts))
        .select("hour", "incident_count", "timed_count", "percentage")
        .orderBy(*busiest_first("incident_count", "hour"))
    )


def start_latest_versions(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep one current row per report number as new and re-filed versions arrive.

    A streaming aggregate keeps each report's current version in the
    state store; every batch appends only the reports whose version changed.
    """
    current = latest_versions(version_rows(report_stream(spark, landing, files_per_batch)))
    writer = current.writeStream.outputMode("update").foreachBatch(changelog.write_changes(table, ["dr_number"]))
    return _start(spark, writer, trigger, checkpoint)


def read_latest_versions(spark: SparkSession, table: str) -> DataFrame:
    schema = (
        "dr_number bigint, ingest_ts timestamp_ntz, occurred_date date, hour int, area_id int, "
        "area_name string, address string, victim_age int"
    )
    changes = changelog.read_changes(spark, table, spark.createDataFrame([], schema).schema)
    # A later batch only ever replaces a version by a preferred one.
    return latest_versions(changes)


def start_feed_files(
    spark: SparkSession,
    landing: str,
    rows_table: str,
    quarantine_table: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Parse export files as they land into typed rows and a quarantine of bad lines.

    All lines of an export file arrive together, so each batch holds whole
    files and the header of every line is in the same batch.
    """
    write_rows = changelog.write_changes(rows_table)
    write_bad = changelog.write_changes(quarantine_table)

    def parse(batch: DataFrame, batch_id: int) -> None:
        # The parsed lines feed two writes; keep them for both instead of parsing twice.
        parsed = feed.parse_lines(batch).persist()
        try:
            rows, bad = feed.split_parsed(parsed)
            write_rows(rows, batch_id)
            write_bad(bad, batch_id)
        finally:
            parsed.unpersist()

    writer = feed_line_stream(spark, landing, files_per_batch).writeStream.foreachBatch(parse)
    return _start(spark, writer, trigger, checkpoint)


def read_feed_rows(spark: SparkSession, rows_table: str) -> DataFrame:
    return _read_all(spark, rows_table).select(*feed.OUTPUT_COLUMNS)


def read_feed_quarantine(spark: SparkSession, quarantine_table: str) -> DataFrame:
    return _read_all(spark, quarantine_table).select("file_name", "line_no", "line", "reason")


def _read_all(spark: SparkSession, table: str) -> DataFrame:
    folders = [
        f"{table.rstrip('/')}/{n}"
        for n in versioned.committed_children(spark, table, changelog.EPOCH_PREFIX)
    ]
    return spark.read.parquet(*folders)


def _local_time(instant: Column) -> Column:
    """The UTC clock time of an instant, whatever the session's time zone."""
    since = F.make_dt_interval(secs=F.unix_seconds(instant))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def start_watermarked_hourly_counts(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    lateness: str = LATENESS,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Hourly incident counts over occurrence time; reports later than ``lateness`` are dropped.

    Occurrence time is the occurrence date plus the hour (by the default
    cleaning's rules), but never later than the hour of arrival, so a mistyped future
    date does not close the hours before it. A watermark ``lateness`` behind the newest occurrence
    time seen closes hourly windows: each closed window is appended once and
    its state released, and reports for a closed window no longer count.
    Exact copies share their occurrence time and are removed under the same
    watermark; the state holds a digest of each row, not the row.
    """
    raw = drop_empty_rows(report_stream(spark, landing, files_per_batch))
    day = parse_report_date(clean_text(F.col("date_occurred")))
    hour = hour_from_hhmm(F.col("time_occurred"), day)
    occurred = F.unix_date(day).cast("long") * 24 + hour
    arrived = F.unix_date(F.to_date("ingest_ts")).cast("long") * 24 + F.hour("ingest_ts")
    # Local hours counted as if in UTC: the session's time zone plays no part.
    event = F.when(occurred.isNotNull(), F.timestamp_seconds(F.least(occurred, arrived) * 3600))
    timed = raw.select(row_digest(raw).alias("_row"), event.alias("occurred_at")).where(F.col("occurred_at").isNotNull())
    rows = timed.withWatermark("occurred_at", lateness).dropDuplicates(["_row", "occurred_at"])
    counts = (
        rows.groupBy(F.window("occurred_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .select(
            _local_time(F.col("window.start")).alias("window_start"),
            _local_time(F.col("window.end")).alias("window_end"),
            "incident_count",
        )
    )
    writer = counts.writeStream.format("parquet").outputMode("append").option("path", table)
    return _start(spark, writer, trigger, checkpoint)


def read_watermarked_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, incident_count bigint"
    return spark.read.schema(schema).parquet(table).orderBy("window_start")


def start_silent_areas(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Find areas that send no report for much longer than usual; files land in order of arrival.

    Each batch continues from the areas' last arrivals in the change log of the batches before it,
    so a batch that runs again after a failure gives the same rows.
    """
    write = changelog.write_changes(table)

    def find(batch: DataFrame, batch_id: int) -> None:
        before = _silence_log(batch.sparkSession, table).where(F.col("_epoch") < batch_id).drop("_epoch")
        write(silences.find_silences(batch, silences.last_arrivals(before)), batch_id)

    writer = report_stream(spark, landing, files_per_batch).writeStream.foreachBatch(find)
    return _start(spark, writer, trigger, checkpoint)


def _silence_log(spark: SparkSession, table: str) -> DataFrame:
    return changelog.read_changes(spark, table, spark.createDataFrame([], silences.SILENCE_SCHEMA).schema)


def read_silent_areas(spark: SparkSession, table: str) -> DataFrame:
    """All silences so far, those that still last included."""
    return silences.silent_areas(_silence_log(spark, table).drop("_epoch"))


def start_secondary_collisions(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Find collisions that follow another one nearby; late and re-filed reports correct the matches."""

    def update(batch: DataFrame, batch_id: int) -> None:
        followups.update_matches(batch, batch_id, table)

    writer = report_stream(spark, landing, files_per_batch).writeStream.foreachBatch(update)
    return _start(spark, writer, trigger, checkpoint)


def read_secondary_collisions(spark: SparkSession, table: str) -> DataFrame:
    return followups.read_matches(spark, table)

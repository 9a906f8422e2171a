"""Ready-to-run queries over a data folder.

Each function takes a SparkSession and the folder holding the input tables
(``collision_reports.parquet``, ``area_directory.parquet``, ...), builds the
query lazily and returns its DataFrame. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import directory, forecast
from roadlens.operators.cleaning import drop_empty_rows
from roadlens.operators.versions import version_history, version_rows
from roadlens.plans import (
    associations,
    bursts,
    cube,
    delays,
    drift,
    flow,
    followups,
    hours,
    incremental,
    jobs,
    locations,
    merging,
    posts,
    profiles,
    publications,
    quality,
    repairs,
    selections,
    trends,
    yearbook,
    yearly,
)
from roadlens.plans.incidents import clean_incidents as _clean_incidents
from roadlens.plans.incidents import incidents_to_count
from roadlens.session import run_dir
from roadlens.sources import feed, tables, versioned


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed incidents for reports, each of which uses a few of the columns."""
    return incidents_to_count(tables.collision_reports(spark, data_dir))


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed incidents: raw reports after default cleaning, with calendar features."""
    return _clean_incidents(tables.collision_reports(spark, data_dir))


def hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours.hourly_distribution(incidents(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours.peak_hours(incidents(spark, data_dir))


def hour_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours.hour_ranking(incidents(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours.hourly_profile(incidents(spark, data_dir))


def daily_average_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours.daily_average_by_hour(incidents(spark, data_dir))


def flow_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.flow_patterns(incidents(spark, data_dir))


def flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.flow_matrix(incidents(spark, data_dir))


def flow_matrix_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.flow_matrix_mean(incidents(spark, data_dir))


def weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.weekday_names(incidents(spark, data_dir))


def location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.location_stats(incidents(spark, data_dir))


def congested_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.congested_locations(incidents(spark, data_dir))


def congestion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.congestion_summary(incidents(spark, data_dir))


def top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.top_areas(incidents(spark, data_dir))


def rank_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.rank_locations(incidents(spark, data_dir))


def rush_hour_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.rush_hour_hotspots(incidents(spark, data_dir))


def top_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.top_hotspots(incidents(spark, data_dir))


def top_hours_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.top_hours_per_area(incidents(spark, data_dir))


def rush_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.rush_share_by_area(incidents(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_trend(incidents(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.yearly_summary(incidents(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_series(incidents(spark, data_dir))


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.series_stats(incidents(spark, data_dir))


def month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.month_of_year(incidents(spark, data_dir))


def monthly_series_gapfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_series_gapfilled(incidents(spark, data_dir))


def rolling_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_monthly_average(incidents(spark, data_dir))


def year_over_year_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.year_over_year_by_area(incidents(spark, data_dir))


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.anomalous_days(incidents(spark, data_dir))


def report_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.report_cube(incidents(spark, data_dir))


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return selections.morning_rush_2019(incidents(spark, data_dir))


def keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return selections.sample_incidents(incidents(spark, data_dir))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_summary(tables.collision_reports(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(tables.collision_reports(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cleaning_audit(tables.collision_reports(spark, data_dir))


def sample_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sample_preview(tables.collision_reports(spark, data_dir))


def _validated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    base = run_dir(spark, "validation")
    summary = quality.validate_and_quarantine(
        tables.collision_reports(spark, data_dir),
        tables.area_directory(spark, data_dir),
        tables.district_directory(spark, data_dir),
        f"{base}/quarantine",
        f"{base}/passing",
    )
    return summary, f"{base}/quarantine"


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violation counts; the failing rows are written to a quarantine table."""
    return _validated(spark, data_dir)[0]


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table written by the validation job, read back."""
    return quality.read_quarantine(spark, _validated(spark, data_dir)[1])


def enrich_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.enrich_areas(incidents(spark, data_dir), tables.area_directory(spark, data_dir))


def bureau_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.bureau_summary(incidents(spark, data_dir), tables.area_directory(spark, data_dir))


def area_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = drop_empty_rows(tables.collision_reports(spark, data_dir))
    return directory.area_spellings(raw, tables.area_directory(spark, data_dir))


def district_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.district_hotspots(
        incidents(spark, data_dir), tables.district_directory(spark, data_dir)
    )


def reporting_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.reporting_delay_stats(incidents(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.approx_delay_percentiles(incidents(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.approx_distinct_addresses(incidents(spark, data_dir))


def heavy_hitter_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.heavy_hitter_addresses(incidents(spark, data_dir))


def csv_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed report rows parsed from the raw CSV export lines; bad lines go to a quarantine table."""
    folder = run_dir(spark, "feed-ingest")
    feed.parse_lines(tables.feed_lines(spark, data_dir)).write.parquet(f"{folder}/lines")
    rows, bad = feed.split_parsed(spark.read.parquet(f"{folder}/lines"))
    bad.write.parquet(f"{folder}/quarantine")
    return rows


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.file_summary(tables.feed_lines(spark, data_dir))


def _preprocessed(spark: SparkSession, data_dir: str) -> jobs.PreprocessResult:
    raw = tables.collision_reports(spark, data_dir)
    return jobs.preprocess_job(raw, f"{run_dir(spark, 'preprocess')}/processed")


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing job and return the processed table it wrote."""
    result = _preprocessed(spark, data_dir)
    return spark.read.parquet(result.table_path)


def preprocess_job_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the normalising preprocessing job and return the table it wrote."""
    raw = tables.collision_reports(spark, data_dir)
    result = jobs.preprocess_job_normalized(raw, f"{run_dir(spark, 'preprocess-normalized')}/processed")
    return spark.read.parquet(result.table_path)


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess, then write the five standard reports from the processed table."""
    base = run_dir(spark, "report-job")
    raw = tables.collision_reports(spark, data_dir)
    jobs.preprocess_job(raw, f"{base}/processed")
    processed = versioned.read_latest(spark, f"{base}/processed")
    return jobs.report_job(processed, f"{base}/reports")


def processed_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the processed incidents as CSV files and read the export back."""
    folder = jobs.export_csv(clean_incidents(spark, data_dir), f"{run_dir(spark, 'csv-export')}/incidents")
    return jobs.read_exported_csv(spark, folder)


def cleaned_table_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cleaned reports (no calendar features) and read the table back."""
    raw = tables.collision_reports(spark, data_dir)
    folder = jobs.save_cleaned_table(raw, f"{run_dir(spark, 'cleaned')}/cleaned")
    return spark.read.parquet(folder)


def incremental_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a processed table current while the feed grows, and return it.

    The feed is taken as it stood at three points of its arrival period and at its
    end; each run picks up from the committed state of the one before.
    """
    table = f"{run_dir(spark, 'incremental')}/processed"
    feed_now = tables.collision_reports(spark, data_dir)
    arrived = F.col("ingest_ts")
    first, last = feed_now.agg(F.min(arrived), F.max(arrived)).first()
    cuts = [first + (last - first) * part / 4 for part in (1, 2, 3)] if first else []
    for cut in cuts:
        incremental.process_new_reports(feed_now.where(arrived.isNull() | (arrived <= F.lit(str(cut)).cast("timestamp_ntz"))), table)
    incremental.process_new_reports(feed_now, table)
    return incremental.read_processed(spark, table)


def upsert_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the report table into a current-reports table and return that table."""
    table = f"{run_dir(spark, 'current-reports')}/reports"
    folder = incremental.merge_latest_versions(tables.collision_reports(spark, data_dir), table)
    return spark.read.parquet(folder)


def collision_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_counts(incidents(spark, data_dir))


def auto_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports with their date text converted to timestamps where any row parses."""
    return quality.converted_reports(tables.collision_reports(spark, data_dir))


def arrival_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours.arrival_hour_profile(incidents(spark, data_dir))


def timestamp_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours.timestamp_features(incidents(spark, data_dir))


def crash_type_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.crash_type_by_area(incidents(spark, data_dir))


def victim_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.victim_profile(incidents(spark, data_dir))


def premise_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.premise_mix(incidents(spark, data_dir))


def mo_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.mo_code_frequency(incidents(spark, data_dir))


def csv_preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw CSV exports to a processed CSV table, which is read back."""
    base = run_dir(spark, "csv-preprocess")
    return jobs.csv_preprocess_job(tables.feed_lines(spark, data_dir), base)


def csv_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw CSV exports to five saved CSV reports; returns the rows of all of them."""
    return jobs.csv_report_job(tables.feed_lines(spark, data_dir), run_dir(spark, "csv-reports"))


def repair_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.repair_locations(
        incidents(spark, data_dir), tables.area_directory(spark, data_dir), tables.district_directory(spark, data_dir)
    )


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each report with the period in which it was current."""
    return version_history(version_rows(tables.collision_reports(spark, data_dir)))


def secondary_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return followups.secondary_collisions(incidents(spark, data_dir))


def counts_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per area as they stood at each month end."""
    return publications.counts_as_published(tables.collision_reports(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed between the publications of the last days of 2023 and 2024."""
    return publications.snapshot_changes(tables.collision_reports(spark, data_dir))


def collision_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bursts.collision_bursts(incidents(spark, data_dir))


def area_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearbook.area_time_rollup(incidents(spark, data_dir))


def distinct_addresses_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save address summaries per area and day, and answer twelve-month periods from them alone."""
    folder = f"{run_dir(spark, 'address-summaries')}/daily"
    yearbook.daily_address_summaries(incidents(spark, data_dir)).write.parquet(folder)
    return yearbook.distinct_addresses(spark.read.parquet(folder))


def delay_trend_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.delay_trend_by_area(incidents(spark, data_dir))


def frequent_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return associations.frequent_sets(incidents(spark, data_dir))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.feed_drift(incidents(spark, data_dir))


def response_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.response_posts(incidents(spark, data_dir), tables.district_directory(spark, data_dir))


def merge_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports of the live feed and the CSV exports together."""
    raw, lines = tables.collision_reports(spark, data_dir), tables.feed_lines(spark, data_dir)
    return merging.merge_exports(raw, lines, run_dir(spark, "merge-exports"))


def processed_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the processed table by year, add the reports since 2025, and show which years that replaced."""
    table = f"{run_dir(spark, 'processed-by-year')}/incidents"
    raw = tables.collision_reports(spark, data_dir)
    later = F.coalesce(F.col("ingest_ts") >= F.lit("2025-01-01").cast("timestamp_ntz"), F.lit(False))
    yearly.add_reports(raw.where(~later), table)
    added = yearly.add_reports(raw.where(later), table)
    return yearly.load_summary(yearly.read_by_year(spark, table), added)

"""Jobs write what they promise, and reruns replace what readers see."""

import csv
import glob

import pytest
from pyspark.sql import functions as F

from roadlens import queries
from roadlens.operators.cleaning import clean_exact
from roadlens.plans import jobs
from roadlens.plans.incidents import CLEAN_INCIDENTS_SQL, clean_incidents
from roadlens.schema import COLLISION_REPORTS
from roadlens.sources import tables, versioned
from tests.oracle import assert_matches


def test_preprocess_job_writes_clean_incidents(spark, medium_dir):
    assert_matches(queries.preprocess_job(spark, medium_dir), medium_dir, CLEAN_INCIDENTS_SQL)


def test_preprocess_side_reports_equal_stand_alone_reports(spark, small_dir, scratch):
    raw = tables.collision_reports(spark, small_dir)
    result = jobs.preprocess_job(raw, f"{scratch}/processed")
    assert result.cleaning_audit.collect() == queries.cleaning_audit(spark, small_dir).collect()
    assert result.null_profile.collect() == queries.null_profile(spark, small_dir).collect()


def test_rerun_replaces_output(spark, small_dir, scratch):
    raw = tables.collision_reports(spark, small_dir)
    target = f"{scratch}/processed"
    jobs.preprocess_job(raw.limit(100), target)
    jobs.preprocess_job(raw, target)
    found = spark.read.parquet(target)
    assert found.columns == clean_incidents(raw).columns
    assert found.exceptAll(clean_incidents(raw)).count() == 0
    assert found.count() == clean_incidents(raw).count()


def test_export_reads_with_other_csv_tools(spark, small_dir, scratch):
    # Made-up address with quotes and commas.
    address = '5 "OLD, OAK" ST'
    rows = clean_incidents(tables.collision_reports(spark, small_dir)).limit(5).withColumn("address", F.lit(address))
    for _ in range(2):
        jobs.export_csv(rows, f"{scratch}/export")
    lines = [line for part in glob.glob(f"{scratch}/export/part-*.csv") for line in csv.DictReader(open(part, newline=""))]
    assert [line["address"] for line in lines] == [address] * 5


@pytest.mark.parametrize("how", ["empty_file", "limit_zero"])
def test_empty_input_writes_empty_table(spark, small_dir, scratch, how):
    if how == "empty_file":
        spark.createDataFrame([], COLLISION_REPORTS).write.parquet(f"{scratch}/empty")
        raw = spark.read.schema(COLLISION_REPORTS).parquet(f"{scratch}/empty")
    else:
        raw = tables.collision_reports(spark, small_dir).limit(0)
    result = jobs.preprocess_job(raw, f"{scratch}/processed")
    assert spark.read.parquet(result.table_path).count() == 0
    audit = result.cleaning_audit.collect()[0]
    assert (audit.rows_before, audit.rows_after, audit.removed_percentage) == (0, 0, 0.0)
    assert result.null_profile.count() == 0


def test_normalized_preprocess_matches_sql(spark, medium_dir):
    assert_matches(
        queries.preprocess_job_normalized(spark, medium_dir), medium_dir, jobs.PREPROCESS_NORMALIZED_SQL
    )


def test_report_job_writes_five_single_file_reports(spark, small_dir, scratch):
    raw = tables.collision_reports(spark, small_dir)
    inc = clean_incidents(raw)
    out = jobs.report_job(inc, f"{scratch}/reports")
    counts = {r.report: r.row_count for r in out.collect()}
    assert list(counts) == list(jobs.STANDARD_REPORTS)
    expected = {
        "hour_ranking": queries.hour_ranking,
        "top_areas": queries.top_areas,
        "flow_matrix": queries.flow_matrix,
        "top_hotspots": queries.top_hotspots,
        "monthly_series": queries.monthly_series,
    }
    for name, query in expected.items():
        folder = versioned.latest_version(spark, f"{scratch}/reports/{name}")
        parts = glob.glob(f"{folder}/part-*.csv")
        assert len(parts) == 1
        want = query(spark, small_dir)
        written = spark.read.schema(want.schema).option("header", True).csv(folder)
        assert [tuple(r) for r in written.collect()] == [tuple(r) for r in want.collect()]
        assert counts[name] == want.count()


def test_csv_export_round_trip(spark, medium_dir):
    exported = queries.processed_csv_export(spark, medium_dir)
    assert_matches(exported, medium_dir, CLEAN_INCIDENTS_SQL)


def test_cleaned_table_save(spark, small_dir):
    saved = queries.cleaned_table_save(spark, small_dir)
    want = clean_exact(tables.collision_reports(spark, small_dir))
    assert saved.columns == want.columns
    assert saved.exceptAll(want).count() == 0 and want.exceptAll(saved).count() == 0

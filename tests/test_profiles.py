"""Profile reports against SQL, the CSV job against its parts, and small cases by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens import queries
from roadlens.functions.dates import parse_report_date
from roadlens.operators.versions import preference
from roadlens.plans import hours, locations, profiles
from roadlens.plans.incidents import with_incidents
from roadlens.sources import feed
from roadlens.sources.csv_files import read_csv
from roadlens.streaming.sources import without_copies
from tests.oracle import assert_matches

REPORTS = [
    (queries.timestamp_features, hours.TIMESTAMP_FEATURES_SQL),
    (queries.crash_type_by_area, profiles.CRASH_TYPE_BY_AREA_SQL),
    (queries.victim_profile, profiles.VICTIM_PROFILE_SQL),
    (queries.premise_mix, profiles.PREMISE_MIX_SQL),
    (queries.mo_code_frequency, profiles.MO_CODE_FREQUENCY_SQL),
]


@pytest.mark.parametrize("query,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, medium_dir, query, sql):
    assert_matches(query(spark, medium_dir), medium_dir, with_incidents(sql))


def test_csv_job_keeps_distinct_rows_with_filled_text(spark, small_dir):
    found = queries.csv_preprocess_job(spark, small_dir)
    rows = queries.csv_feed_ingest(spark, small_dir).drop("file_name", "line_no")
    assert found.count() == rows.dropna("all").distinct().count()
    text = [name for name, kind in found.dtypes if kind == "string"]
    assert found.where(" or ".join(f"{name} is null" for name in text)).count() == 0


def test_typed_dates(spark):
    texts = {
        "1/5/2019": dt.date(2019, 1, 5),
        "01/05/2019 12:00:00 AM": dt.date(2019, 1, 5),
        "2019-01-05": dt.date(2019, 1, 5),
        "2019-1-5": None,
        "2019/01/05": None,
        "02/30/2019": None,
        "2016-02-31": None,
        "unknown": None,
    }
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_report_date(F.col("t")))
    assert {row[0]: row[1] for row in found.collect()} == texts


def test_long_quoted_fields_parse(spark):
    long, quotes = "x" * 100_000, '""' * 20_000
    fields = spark.range(1).select(feed.split_fields(F.lit(f'a,"{long}","{quotes}"'))).first()[0]
    assert fields == ["a", long, '"' * 20_000]
    assert spark.range(1).select(F.lit(f'a,"{long}","{quotes}"').rlike(feed.WELL_FORMED)).first()[0]


def test_support_thresholds(spark):
    counts = {"a": 4, "b": 5, "c": 49, "d": 50}
    rows = [(place, 1) for place, n in counts.items() for _ in range(n)]
    incidents = spark.createDataFrame(rows, "address string, hour int")
    assert [r["address"] for r in locations.location_stats(incidents).collect()] == ["d", "c", "b"]
    assert [r["address"] for r in locations.congested_locations(incidents).collect()] == ["d"]


def test_latest_version_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    columns = "ingest_ts string, area_id int, area_name string, address string, occurred_date date, hour int, victim_age int"
    rows = [(f"2024-03-10 {clock}:00", 1, None, None, None, None, None) for clock in ("02:30", "03:10")]
    versions = spark.createDataFrame(rows, columns).withColumn("ingest_ts", F.col("ingest_ts").cast("timestamp_ntz"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert versions.agg(F.min_by(F.col("ingest_ts").cast("string"), preference())).first()[0].endswith("03:10:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_late_report_is_kept_and_its_copy_dropped(spark, small_dir, scratch):
    raw = queries.tables.collision_reports(spark, small_dir).where("ingest_ts is not null").orderBy("ingest_ts")
    late, landing = raw.limit(1), f"{scratch}/landing"
    for part in (raw.orderBy(F.desc("ingest_ts")).limit(3), late, late):
        part.coalesce(1).write.mode("append").parquet(landing)
        stream = without_copies(spark.readStream.schema(raw.schema).parquet(landing))
        stream.writeStream.format("parquet").option("path", f"{scratch}/out").option(
            "checkpointLocation", f"{scratch}/state"
        ).trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 4


def test_numeric_columns_with_missing_tokens_stay_numeric(spark, scratch):
    with open(f"{scratch}/in.csv", "w") as out:
        out.write("n,x,t\n1,1.5,a\nNA,N/A,b\n3,2,NULL\n")
    found = read_csv(spark, f"{scratch}/in.csv", null_tokens=("NA", "N/A", "NULL"))
    assert dict(found.dtypes) == {"n": "bigint", "x": "double", "t": "string"}
    assert [tuple(r) for r in found.collect()] == [(1, 1.5, "a"), (None, None, "b"), (3, 2.0, None)]

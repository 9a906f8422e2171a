"""CSV reading, column roles, timestamp features and the small edge-case feed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators import cleaning
from roadlens.operators.columns import find_column, location_column, time_like_columns
from roadlens.operators.features import add_calendar_features, add_timestamp_features, auto_timestamps
from roadlens.plans import hours, trends
from roadlens.plans.jobs import clean_normalized
from roadlens.sources import tables
from roadlens.sources.csv_files import csv_writer, read_csv

# A small made-up feed with the usual dirt: an exact copy, a near copy, an
# unpadded date, out-of-range times, an impossible date, a missing time and area,
# and an empty row.
EDGE_CSV = """report_id,Date Occurred,Time Occurred,Area Name
1,01/07/2024,1730,North
1,01/07/2024,1730,North
2,01/07/2024,1730," north "
3,1/8/2024,5,South
4,01/08/2024,2400,South
5,01/08/2024,-5,South
6,02/29/2024,,East
7,02/30/2024,800,East
8,,,West
9,12/31/2023,959,
,,,
"""


@pytest.fixture()
def edge(spark, scratch):
    path = f"{scratch}/edge.csv"
    with open(path, "w") as fh:
        fh.write(EDGE_CSV)
    schema = T.StructType(
        [
            T.StructField("report_id", T.LongType()),
            T.StructField("Date Occurred", T.StringType()),
            T.StructField("Time Occurred", T.IntegerType()),
            T.StructField("Area Name", T.StringType()),
        ]
    )
    return spark.read.schema(schema).options(header="true", ignoreLeadingWhiteSpace="false",
                                             ignoreTrailingWhiteSpace="false").csv(path)


def test_edge_null_counts_and_cleaning(spark, edge):
    nulls = edge.agg(*[F.count_if(F.col(f"`{c}`").isNull()) for c in edge.columns]).first()
    assert list(nulls) == [1, 2, 3, 2]
    assert cleaning.drop_empty_rows(edge).count() == 10
    assert cleaning.clean_exact(edge).count() == 9
    normalized = cleaning.drop_exact_copies(
        cleaning.normalize_text(cleaning.drop_identifier_columns(cleaning.drop_empty_rows(edge)))
    )
    assert normalized.count() == 8


def test_edge_features(spark, edge):
    feats = add_calendar_features(cleaning.clean_exact(edge), "Date Occurred", "Time Occurred")
    got = {
        (r.report_id, r["Area Name"]): (r.hour, r.day_of_week, r.month, r.year, r.is_rush)
        for r in feats.collect()
    }
    assert got == {
        (1, "NORTH"): (17, 7, 1, 2024, 1),
        (2, "NORTH"): (17, 7, 1, 2024, 1),
        (3, "SOUTH"): (0, 1, 1, 2024, 0),
        (4, "SOUTH"): (23, 1, 1, 2024, 0),
        (5, "SOUTH"): (0, 1, 1, 2024, 0),
        (6, "EAST"): (0, 4, 2, 2024, 0),
        (7, "EAST"): (8, None, None, None, 1),
        (8, "WEST"): (None, None, None, None, 0),
        (9, None): (9, 7, 12, 2023, 1),
    }
    sunday_first = add_calendar_features(
        cleaning.clean_exact(edge), "Date Occurred", "Time Occurred", week_start="sunday"
    )
    assert {r.report_id: r.day_of_week for r in sunday_first.collect()}[1] == 1
    by_hour = {r.hour: r.incident_count for r in hours.hourly_profile(feats).collect()}
    assert by_hour == {0: 3, 17: 2, 8: 1, 9: 1, 23: 1, None: 1}
    assert [r.hour for r in hours.peak_hours(feats).collect()] == [0]
    yearly = {r.year: (r.incident_count, r.avg_hour) for r in trends.yearly_summary(feats).collect()}
    assert yearly == {2024: (6, 9.5), 2023: (1, 9.0), None: (2, 8.0)}


def test_blank_text_option(spark, edge):
    filled = cleaning.clean_exact(edge, blanks="empty")
    assert filled.where(F.col("Area Name") == "").count() == 1
    assert filled.where(F.col("Area Name").isNull()).count() == 0


def test_read_csv_inferred_and_tokens(spark, small_dir, scratch):
    inc = tables.collision_reports(spark, small_dir).select("dr_number", "time_occurred", "area_name")
    csv_writer(inc).csv(f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out")
    assert dict(back.dtypes)["dr_number"] == "bigint"
    assert back.count() == inc.count()
    # Made-up file with several missing-value tokens.
    with open(f"{scratch}/tokens.csv", "w") as fh:
        fh.write("a,b\n1,NA\nN/A,x\nNULL,null\n4, \n")
    typed = read_csv(
        spark, f"{scratch}/tokens.csv",
        schema=T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())]),
        null_tokens=("", "NA", "N/A", "NULL", "null"),
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    )
    assert [tuple(r) for r in typed.collect()] == [(1, None), (None, "x"), (None, None), (4, " ")]


def test_column_roles(spark, small_dir):
    raw = tables.collision_reports(spark, small_dir)
    assert time_like_columns(raw) == ["date_reported", "date_occurred", "time_occurred"]
    assert location_column(raw, "address") == "address"
    assert location_column(raw) == "area_name"
    assert find_column(raw, ("area",), exclude=("_id",)) == "area_name"
    with pytest.raises(ValueError, match="no column"):
        find_column(raw, ("nothing_like_this",))


def test_auto_timestamps_converts_text_dates_only(spark, small_dir):
    raw = tables.collision_reports(spark, small_dir)
    out = auto_timestamps(raw)
    assert out.columns[-2:] == ["date_reported", "date_occurred"]
    types = dict(out.dtypes)
    assert types["date_occurred"] == "timestamp_ntz" and types["time_occurred"] == "int"
    row = out.where("dr_number IS NOT NULL AND date_occurred IS NOT NULL").first()
    assert row.date_occurred.hour == 0


def test_timestamp_features_sunday_first(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 7, 17, 30),), (dt.datetime(2024, 1, 8, 6, 0),), (None,)],
        "event_time timestamp_ntz",
    )
    got = [(r.hour, r.day_of_week, r.is_rush) for r in add_timestamp_features(df).collect()]
    assert got == [(17, 1, 1), (6, 2, 0), (None, None, 0)]


def test_normalized_cleaning_merges_look_alikes(spark, small_dir):
    raw = tables.collision_reports(spark, small_dir)
    merged = clean_normalized(raw)
    assert "dr_number" not in merged.columns
    assert merged.count() <= cleaning.clean_exact(raw).count()

"""Cleaning gives exact results without work or memory that grows with the width of the reports."""

import datetime as dt

from pyspark.sql import functions as F

from roadlens.functions.dates import parse_report_date
from roadlens.functions.text import UNICODE_SPACES, clean_text, strip_unicode
from roadlens.plans.flow import flow_matrix
from roadlens.plans.incidents import clean_incidents, incidents_to_count
from roadlens.schema import COLLISION_REPORTS
from roadlens.sources.feed import parse_lines


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_is_trimmed_at_both_ends_without_a_regular_expression(spark):
    texts = [*(f"{c}a{c}b{c}{c}" for c in UNICODE_SPACES), UNICODE_SPACES, "​a", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", clean_text(F.col("t")).alias("t"))
    assert [r.t for r in df.orderBy("i").collect()] == [*(f"A{c}B" for c in UNICODE_SPACES), None, "​A", None, None]
    assert "regexp" not in _plan(df).lower()


def test_plain_text_is_not_compared_with_every_unicode_space(spark):
    df = spark.createDataFrame([("\t a b\n",), ("\u3000a\u00e9 ",), ("\u2003",), (None,)], "t string").select(strip_unicode(F.col("t")).alias("t"))
    assert [r.t for r in df.collect()] == ["a b", "a\u00e9", "", None]
    assert "octet_length" in _plan(df)


def test_report_dates_of_every_accepted_shape(spark):
    day = dt.date(2019, 2, 3)
    expected = {
        "2/3/2019": day, "02/03/2019": day, "2019-02-03": day, "02/03/2019 12:00:00 AM": day, "2/3/2019\t7:05": day,
        "2/3/2019 7:05pm": day, "2/3/2019\n": None, "02/30/2019": None, "2/3/19": None, "2/3/2019 noon": None,
        "2019/02/03": None, "2019-2-3": None, "a/b": None, "/": None, "": None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in expected], "t string").select("t", parse_report_date(F.col("t")).alias("d"))
    assert {r.t: r.d for r in df.collect()} == expected
    assert _plan(df).lower().count("regexp_replace") == 0


def test_reports_remove_copies_without_moving_unused_columns(spark):
    # Made-up rows: copies, rows that differ only in where a value is missing, and an empty one.
    at = dt.datetime(2019, 2, 4, 1, 2, 3, 4)
    base = {"dr_number": 1, "date_occurred": "2/3/2019", "time_occurred": 830, "address": "A ST", "ingest_ts": at}
    rows = [base, base, base | {"address": None, "cross_street": "A ST"}, base | {"latitude": 0.0}, base | {"latitude": -0.0},
            base | {"dr_number": None}, base | {"dr_number": None}, {}]
    raw = spark.createDataFrame([tuple(r.get(c) for c in COLLISION_REPORTS.names) for r in rows], COLLISION_REPORTS)
    found = incidents_to_count(raw)
    key = lambda row: str(row).replace("-0.0", "0.0")
    assert sorted(map(key, found.collect())) == sorted(map(key, clean_incidents(raw).collect()))
    assert found.count() == 4
    exchanges = [line for line in _plan(flow_matrix(found)).splitlines() if "Exchange" in line]
    assert exchanges and not any("address" in line for line in exchanges)


def test_export_fields_are_looked_up_once(spark):
    lines = spark.range(1).selectExpr("string(id) file_name", "id line_no", "string(id) line")
    assert 0 < _plan(parse_lines(lines)).count("array_position(") <= 4

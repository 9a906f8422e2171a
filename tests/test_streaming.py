"""Streaming jobs equal their batch counterparts after all files land, across restarts."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadlens.operators.versions import latest_versions, version_rows
from roadlens.plans import followups, hours
from roadlens.plans.incidents import clean_incidents
from roadlens.plans.incremental import UPSERT_LATEST_VERSIONS_SQL
from roadlens.schema import COLLISION_REPORTS
from roadlens.sources import feed, tables
from roadlens.streaming import followups as live_followups
from roadlens.streaming import jobs
from roadlens.streaming.sources import processed_stream
from tests.oracle import assert_matches

SLICES = 4


def _land_reports(spark, data_dir, landing, first, last):
    """Write arrival-time slices ``first``..``last - 1`` of the report table as landing files."""
    raw = tables.collision_reports(spark, data_dir)
    stamps = sorted(r[0] for r in raw.select("ingest_ts").where("ingest_ts IS NOT NULL").collect())
    cuts = [stamps[len(stamps) * i // SLICES] for i in range(1, SLICES)]
    bounds = [None, *cuts, None]
    for i in range(first, last):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ingest_ts") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("ingest_ts") <= F.lit(hi))
        if i == 0:
            cond = cond | F.col("ingest_ts").isNull()
        raw.where(cond).coalesce(1).write.parquet(f"{landing}/arrival_{i:04d}")
    return f"{landing}/*"


def _run_in_two_parts(spark, small_dir, scratch, start):
    """Land half the slices, run, land the rest, restart from the same checkpoint."""
    landing = f"{scratch}/landing"
    glob = _land_reports(spark, small_dir, landing, 0, 2)
    start(glob).awaitTermination()
    _land_reports(spark, small_dir, landing, 2, SLICES)
    q = start(glob)
    q.awaitTermination()
    assert q.exception() is None


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_equals_batch_cleaning(spark, small_dir, scratch):
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    _run_in_two_parts(
        spark, small_dir, scratch,
        lambda glob: jobs.start_ingest(spark, glob, table, ckpt, files_per_batch=1),
    )
    _same_multiset(jobs.read_ingested(spark, table), clean_incidents(tables.collision_reports(spark, small_dir)))


def test_stream_ingest_drops_copy_in_later_batch(spark, small_dir, scratch):
    # Made-up report and an exact copy of it landing in a later file.
    t = dt.datetime(2020, 1, 1, 12, 0, 0)
    row = (1, "01/02/2020", "01/01/2020", 1730, 7, "X", 701, 1, "D", None, 30, "M", "W", 101,
           "STREET", "1 MAIN ST", None, 1.0, 2.0, t)
    later = (2,) + row[1:-1] + (t + dt.timedelta(minutes=5),)
    spark.createDataFrame([row], COLLISION_REPORTS).coalesce(1).write.parquet(f"{scratch}/landing/a")
    spark.createDataFrame([row, later], COLLISION_REPORTS).coalesce(1).write.parquet(f"{scratch}/landing/b")
    q = jobs.start_ingest(spark, f"{scratch}/landing/*", f"{scratch}/table", f"{scratch}/ckpt", files_per_batch=1)
    q.awaitTermination()
    got = sorted(r.dr_number for r in jobs.read_ingested(spark, f"{scratch}/table").collect())
    assert got == [1, 2]


def test_stream_daily_area_counts(spark, small_dir, scratch):
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    _run_in_two_parts(
        spark, small_dir, scratch,
        lambda glob: jobs.start_daily_area_counts(spark, glob, table, ckpt, files_per_batch=1),
    )
    inc = clean_incidents(tables.collision_reports(spark, small_dir))
    want = (
        inc.where("occurred_date IS NOT NULL AND area_name IS NOT NULL")
        .groupBy("occurred_date", "area_name").agg(F.count(F.lit(1)).alias("incident_count"))
    )
    _same_multiset(jobs.read_daily_area_counts(spark, table), want)


def test_stream_hourly_distribution(spark, small_dir, scratch):
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    _run_in_two_parts(
        spark, small_dir, scratch,
        lambda glob: jobs.start_hourly_distribution(spark, glob, table, ckpt, files_per_batch=1),
    )
    want = hours.hourly_distribution(clean_incidents(tables.collision_reports(spark, small_dir)))
    assert jobs.read_hourly_distribution(spark, table).collect() == want.collect()


def test_stream_latest_versions(spark, small_dir, scratch):
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    _run_in_two_parts(
        spark, small_dir, scratch,
        lambda glob: jobs.start_latest_versions(spark, glob, table, ckpt, files_per_batch=1),
    )
    assert_matches(jobs.read_latest_versions(spark, table), small_dir, UPSERT_LATEST_VERSIONS_SQL)


def test_stream_feed_files(spark, small_dir, scratch):
    lines = tables.feed_lines(spark, small_dir)
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    half = len(names) // 2
    rows_t, bad_t, ckpt = f"{scratch}/rows", f"{scratch}/bad", f"{scratch}/ckpt"
    for i, name in enumerate(names[:half]):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(f"{scratch}/landing/f{i:04d}")
    def start():
        return jobs.start_feed_files(spark, f"{scratch}/landing/*", rows_t, bad_t, ckpt, files_per_batch=1)

    start().awaitTermination()
    for i, name in enumerate(names[half:], start=half):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(f"{scratch}/landing/f{i:04d}")
    start().awaitTermination()
    want_rows, want_bad = feed.parse_feed(lines)
    _same_multiset(jobs.read_feed_rows(spark, rows_t), want_rows)
    _same_multiset(jobs.read_feed_quarantine(spark, bad_t), want_bad)


def test_watermarked_counts_single_batch_are_exact_for_closed_hours(spark, small_dir, scratch):
    landing = f"{scratch}/landing"
    tables.collision_reports(spark, small_dir).coalesce(1).write.parquet(f"{landing}/all")
    q = jobs.start_watermarked_hourly_counts(spark, f"{landing}/*", f"{scratch}/t", f"{scratch}/c", lateness="30 days")
    q.awaitTermination()
    got = jobs.read_watermarked_hourly_counts(spark, f"{scratch}/t").toPandas()
    inc = clean_incidents(tables.collision_reports(spark, small_dir)).where(
        "occurred_date IS NOT NULL AND hour IS NOT NULL"
    ).select("occurred_date", "hour").toPandas()
    inc["start"] = pd.to_datetime(inc.occurred_date) + pd.to_timedelta(inc.hour, unit="h")
    truth = inc.groupby("start").size()
    closed = truth[truth.index + pd.Timedelta(hours=1) <= truth.index.max() - pd.Timedelta(days=30)]
    got_map = dict(zip(pd.to_datetime(got.window_start), got.incident_count))
    assert got_map == closed.to_dict()


def test_watermark_never_overcounts_in_many_batches(spark, small_dir, scratch):
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    _run_in_two_parts(
        spark, small_dir, scratch,
        lambda glob: jobs.start_watermarked_hourly_counts(spark, glob, table, ckpt, files_per_batch=1),
    )
    got = jobs.read_watermarked_hourly_counts(spark, table).toPandas()
    inc = clean_incidents(tables.collision_reports(spark, small_dir)).where(
        "occurred_date IS NOT NULL AND hour IS NOT NULL"
    ).select("occurred_date", "hour").toPandas()
    inc["start"] = pd.to_datetime(inc.occurred_date) + pd.to_timedelta(inc.hour, unit="h")
    truth = inc.groupby("start").size().to_dict()
    for start, n in zip(pd.to_datetime(got.window_start), got.incident_count):
        assert 0 < n <= truth[start]
    assert (got.window_end - got.window_start == pd.Timedelta(hours=1)).all()


def test_copies_are_found_by_numbers_and_dates_read_once(spark, small_dir):
    incidents = processed_stream(tables.collision_reports(spark, small_dir))
    days = incidents.where("occurred_date IS NOT NULL").groupBy("occurred_date").count()
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    assert "to_json" not in plan and plan.count("regexp_extract(") == 1


def test_current_versions_hold_each_value_once(spark, small_dir):
    versions = version_rows(tables.collision_reports(spark, small_dir))
    plan = latest_versions(versions)._jdf.queryExecution().optimizedPlan().toString()
    assert "min(struct(" in plan and "min_by(" not in plan


def test_state_rows_are_not_looked_up_to_count_them(spark, small_dir, scratch):
    tables.collision_reports(spark, small_dir).coalesce(1).write.parquet(f"{scratch}/landing/one")
    query = jobs.start_hourly_distribution(spark, f"{scratch}/landing/*", f"{scratch}/table", f"{scratch}/ckpt")
    query.awaitTermination()
    states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
    assert states and all(state["numRowsTotal"] <= 0 for state in states)


def test_reports_a_microsecond_apart_both_stay(spark, small_dir, scratch):
    report = tables.collision_reports(spark, small_dir).where("dr_number IS NOT NULL AND ingest_ts IS NOT NULL").limit(1)
    micros = [report.withColumn("ingest_ts", F.expr(f"timestamp_ntz'2024-05-01 10:00:00.00000{n}'")) for n in (1, 1, 2)]
    micros[0].union(micros[1]).union(micros[2]).coalesce(1).write.parquet(f"{scratch}/landing/one")
    jobs.start_ingest(spark, f"{scratch}/landing/*", f"{scratch}/table", f"{scratch}/ckpt").awaitTermination()
    assert jobs.read_ingested(spark, f"{scratch}/table").count() == 2


def _followers_live(spark, scratch, batches):
    """Run each batch as a restart of the live job; the matches after each one."""
    seen = []
    for i, batch in enumerate(batches):
        batch.coalesce(1).write.parquet(f"{scratch}/landing/{i:04d}")
        query = jobs.start_secondary_collisions(spark, f"{scratch}/landing/*", f"{scratch}/table", f"{scratch}/ckpt")
        query.awaitTermination()
        seen.append(sorted(tuple(r) for r in jobs.read_secondary_collisions(spark, f"{scratch}/table").collect()))
    return seen


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_live_followers_equal_the_batch_report_in_any_order_of_arrival(spark, request, scratch, where):
    raw = tables.collision_reports(spark, request.getfixturevalue(where))
    part = F.pmod(F.xxhash64("dr_number", "ingest_ts", "address"), F.lit(3))
    seen = _followers_live(spark, scratch, [raw.where(part == i) for i in range(3)])
    want = followups.secondary_collisions(clean_incidents(raw)).collect()
    assert seen[-1] == sorted(tuple(r) for r in want)


def test_live_followers_are_corrected_by_refiled_reports(spark, scratch):
    # Made-up reports around midnight at the turn of a year.
    def report(number, day, time, arrived, lat=34.0):
        values = {"dr_number": number, "date_occurred": day, "time_occurred": time, "latitude": lat,
                  "longitude": -118.0, "ingest_ts": dt.datetime(2024, 1, 2, arrived)}
        return tuple(values.get(name) for name in COLLISION_REPORTS.fieldNames())

    follower = report(2, "01/01/2024", 30, 1)
    batches = [
        [follower],
        [report(1, "12/31/2023", 2330, 2), follower],  # the earlier collision arrives late, with a copy
        [report(3, "01/01/2024", 10, 3)],
        [report(1, "12/31/2023", 2330, 4, lat=35.0)],  # moved away
        [report(3, "01/01/2024", 10, 2, lat=36.0)],  # an old version changes nothing
        [report(2, "", 30, 5)],  # its time is no longer known
    ]
    seen = _followers_live(spark, scratch, [spark.createDataFrame(rows, COLLISION_REPORTS) for rows in batches])
    assert seen == [[], [(2, 1, 60)], [(2, 2, 20), (3, 1, 40)], [(2, 1, 20)], [(2, 1, 20)], []]


def test_live_followers_do_not_change_when_a_batch_runs_again(spark, small_dir, scratch):
    raw = tables.collision_reports(spark, small_dir)
    table = f"{scratch}/table"
    for batch_id in (0, 0, 1, 1):
        live_followups.update_matches(raw.where(F.col("dr_number") % 2 == batch_id), batch_id, table)
    want = followups.secondary_collisions(clean_incidents(raw)).collect()
    assert sorted(map(tuple, live_followups.read_matches(spark, table).collect())) == sorted(map(tuple, want))


def test_live_followers_search_once_and_copy_only_what_moved(spark):
    # Made-up places: report 2 moves away, report 4 arrives; both have neighbours in time on either side.
    far, near = (0.5, -2.0), (0.6, -2.0)
    moved = spark.createDataFrame([(2, 100, *near, -1), (2, 100, *far, 1), (4, 130, *near, 1)], "dr_number long, minute long, lat double, lon double, change long")
    places = spark.createDataFrame(
        [(1, 90, *near, 1, 1), (2, 100, *near, 1, 0), (2, 100, *far, 0, 1), (3, 120, *near, 1, 1), (4, 130, *near, 0, 1)],
        "dr_number long, minute long, lat double, lon double, before long, after long",
    )
    found = live_followups.changed_matches(moved, places)
    assert sorted(map(tuple, found.collect())) == [(2, 1, 10, -1), (3, 2, 20, -1), (4, 1, 40, 1), (4, 3, 10, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and plan.count("Generate ") == 4

"""Feed drift, silent areas, crew posts and merged sources against SQL and brute force."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadlens import queries
from roadlens.plans import drift, merging, posts, silences
from roadlens.plans.incidents import with_incidents
from roadlens.sources import feed, tables
from roadlens.streaming import jobs
from tests.oracle import assert_matches


@pytest.mark.parametrize("where", ["medium_dir", "odd_dir"])
def test_drift_matches_sql(spark, request, where):
    data_dir = request.getfixturevalue(where)
    assert_matches(queries.feed_drift(spark, data_dir), data_dir, with_incidents(drift.FEED_DRIFT_SQL))


@pytest.mark.parametrize("where", ["medium_dir", "odd_dir"])
def test_silences_match_sql(spark, request, where):
    data_dir = request.getfixturevalue(where)
    found = silences.find_silences(tables.collision_reports(spark, data_dir))
    assert_matches(silences.silent_areas(found), data_dir, silences.SILENT_AREAS_SQL)


def test_streamed_silences_do_not_depend_on_batches_or_restarts(spark, small_dir, scratch):
    raw = tables.collision_reports(spark, small_dir)
    cuts = [None, "2014-02-03 04:05:06", "2020-01-01 00:00:00", None]
    for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
        after = F.col("ingest_ts") >= F.lit(low or "1900-01-01").cast("timestamp_ntz")
        before = F.col("ingest_ts") <= F.lit(high or "2100-01-01").cast("timestamp_ntz")
        raw.where(after & before).write.parquet(f"{scratch}/landing/{number}")
        for _ in range(2):  # the second run finds nothing new
            jobs.start_silent_areas(
                spark, f"{scratch}/landing/*", f"{scratch}/table", f"{scratch}/checkpoint"
            ).awaitTermination()
    assert_matches(jobs.read_silent_areas(spark, f"{scratch}/table"), small_dir, silences.SILENT_AREAS_SQL)


def test_a_silence_is_reported_while_it_lasts(spark):
    # Made-up arrivals: area 1 stops after its third report, area 2 goes on.
    day = [dt.datetime(2020, 1, d) for d in range(1, 31)]
    rows = [(1, t) for t in day[:3]] + [(2, t) for t in day] + [(2, day[4]), (None, day[5]), (3, None)]
    reports = spark.createDataFrame(rows, "area_id int, ingest_ts timestamp_ntz")
    found = silences.silent_areas(silences.find_silences(reports)).collect()
    assert [tuple(r) for r in found] == [(1, day[2], None, 86400.0)]
    assert silences.silent_areas(silences.find_silences(reports.limit(0))).count() == 0


def _metres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_posts_equal_a_greedy_choice_over_all_pairs(spark, request, where):
    data_dir = request.getfixturevalue(where)
    places = [
        (lat, lon)
        for lat, lon in queries.incidents(spark, data_dir).select("latitude", "longitude").collect()
        if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180 and (lat, lon) != (0, 0)
    ]
    centres = {
        (d["district_id"], d["area_id"]): (d["centroid_lat"], d["centroid_lon"])
        for d in tables.district_directory(spark, data_dir).collect()
    }
    near = {d: {i for i, p in enumerate(places) if _metres(p, c) <= 2000} for d, c in centres.items()}
    expected, covered = [], set()
    while len(expected) < 10:
        district, area = min(near, key=lambda d: (-len(near[d] - covered), d))
        fresh = near[district, area] - covered
        if not fresh:
            break
        covered |= fresh
        share = (20000 * len(covered) + len(places)) // (2 * len(places)) / 100
        expected.append((len(expected) + 1, district, area, len(fresh), share))
    assert [tuple(r) for r in queries.response_posts(spark, data_dir).collect()] == expected and expected


def test_posts_end_when_nothing_is_left_to_cover(spark, small_dir):
    districts = tables.district_directory(spark, small_dir)
    assert posts.response_posts(queries.incidents(spark, small_dir).where("false"), districts).count() == 0


def test_merged_sources_hold_every_number_once(spark, small_dir, scratch):
    raw, lines = tables.collision_reports(spark, small_dir), tables.feed_lines(spark, small_dir)
    # Made-up overlap: the live feed also holds a few numbers of the exports.
    parsed = feed.parse_lines(lines, "line_id").where("dr_number IS NOT NULL AND reason IS NULL")
    shared = [r[0] for r in parsed.select("dr_number").distinct().orderBy("dr_number").limit(5).collect()]
    extra = raw.where("dr_number IS NOT NULL").limit(1).drop("dr_number").crossJoin(
        spark.createDataFrame([(n,) for n in shared], "dr_number long")
    )
    both = raw.unionByName(extra)
    merged = merging.merge_exports(both, lines, f"{scratch}/merged")
    current = {r["dr_number"]: r for r in merging.latest_versions(merging.version_rows(both)).collect()}
    last = {}
    for row in sorted(parsed.collect(), key=lambda r: r["line_id"]):
        last[row["dr_number"]] = row
    rows = merged.collect()
    assert len(rows) == len(current.keys() | last.keys()) and set(shared) <= current.keys()
    for row in rows:
        number = row["dr_number"]
        assert row["source"] == ("feed" if number in current else "export")
        if number in current:
            assert all(row[c] == current[number][c] for c in merging.MERGED_COLUMNS)
        else:
            line = last[number]
            assert (row["area_id"], row["victim_age"]) == (line["area_id"], line["victim_age"])
            assert row["address"] == (" ".join((line["address"] or "").split()).upper() or None)
            assert row["area_name"] == ((line["area_name"] or "").strip().upper() or None)
    again = merging.merge_exports(both, lines, f"{scratch}/merged")
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    assert spark.read.parquet(f"{scratch}/merged/quarantine").columns == ["file_name", "line_no", "line", "reason"]

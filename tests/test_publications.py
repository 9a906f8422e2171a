"""Publications, bursts and yearbook figures against SQL and brute force."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from roadlens import queries
from roadlens.operators.versions import latest_versions, version_rows
from roadlens.plans import associations, bursts, delays, publications, yearbook
from roadlens.plans.incidents import with_incidents
from roadlens.sources import tables
from tests.oracle import assert_matches, duckdb_rows

CASES = [
    (queries.counts_as_published, publications.COUNTS_AS_PUBLISHED_SQL),
    (queries.snapshot_changes, publications.SNAPSHOT_CHANGES_SQL),
    (queries.collision_bursts, with_incidents(bursts.COLLISION_BURSTS_SQL)),
    (queries.delay_trend_by_area, with_incidents(delays.DELAY_TREND_BY_AREA_SQL)),
    (queries.area_time_rollup, with_incidents(yearbook.AREA_TIME_ROLLUP_SQL)),
]


@pytest.mark.parametrize("query, sql", CASES, ids=lambda v: getattr(v, "__name__", ""))
@pytest.mark.parametrize("where", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, where, query, sql):
    data_dir = request.getfixturevalue(where)
    assert_matches(query(spark, data_dir), data_dir, sql)


def test_changes_equal_counted_publications(spark, small_dir):
    raw = tables.collision_reports(spark, small_dir)
    old, new = (
        Counter(
            tuple(row)
            for row in latest_versions(version_rows(raw.where(f"ingest_ts IS NULL OR ingest_ts < DATE '{day}' + 1")))
            .select(*publications.PUBLISHED)
            .collect()
        )
        for day in (publications.OLD_PUBLICATION, publications.NEW_PUBLICATION)
    )
    found = {name: Counter() for name in ("kept", "added", "removed")}
    for change, *row, copies in publications.snapshot_changes(raw).collect():
        found[change][tuple(row)] = copies
    assert found == {"kept": old & new, "added": new - old, "removed": old - new}


def test_runs_go_on_across_midnight_and_end_at_the_gap(spark):
    # Made-up incidents: number, arrival, day, clock time.
    day, next_day = dt.date(2020, 1, 31), dt.date(2020, 2, 1)
    rows = [(1, 1, day, 2340), (2, 1, next_day, 5), (2, 1, next_day, 5), (3, 1, next_day, 35), (4, 1, next_day, 36)]
    rows += [(5, 1, day, 2341), (5, 2, day, 1200), (6, 1, day, 1260), (7, None, day, 1201)]
    incidents = spark.createDataFrame(
        [(n, dt.datetime(2020, 3, a) if a else None, d, t, "A") for n, a, d, t in rows],
        "dr_number long, ingest_ts timestamp_ntz, occurred_date date, time_occurred int, area_name string",
    )
    at = dt.datetime
    assert sorted(map(tuple, bursts.collision_bursts(incidents).collect())) == [
        ("A", at(2020, 1, 31, 12, 0), at(2020, 1, 31, 12, 1), 2),
        ("A", at(2020, 1, 31, 23, 40), at(2020, 2, 1, 0, 5), 2),
        ("A", at(2020, 2, 1, 0, 35), at(2020, 2, 1, 0, 36), 2),
    ]


def test_empty_tables(spark, small_dir):
    raw = tables.collision_reports(spark, small_dir).limit(0)
    assert publications.counts_as_published(raw).count() == 0
    assert publications.snapshot_changes(raw).count() == 0
    (total,) = yearbook.area_time_rollup(queries.incidents(spark, small_dir).where("false")).collect()
    assert tuple(total) == ("total", None, None, None, 0, 0)


def test_merged_summaries_stay_within_five_percent(spark, medium_dir):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in queries.distinct_addresses_any_period(spark, medium_dir).collect()}
    _, exact = duckdb_rows(medium_dir, with_incidents(yearbook.EXACT_ADDRESSES_SQL))
    assert found.keys() == {row[:3] for row in exact}
    for *key, n, addresses in exact:
        assert found[tuple(key)][0] == n and abs(found[tuple(key)][1] - addresses) <= 0.05 * addresses


@pytest.mark.parametrize("where, least", [("small_dir", 12), ("odd_dir", 3)])
def test_frequent_sets_equal_counting_all_sets(spark, request, where, least):
    incidents = queries.incidents(spark, request.getfixturevalue(where))
    rows = incidents.select("crime_code", "premise_code", "mo_codes").collect()
    counts = Counter()
    for crime, premise, codes in rows:
        items = {f"mo:{code}" for code in (codes or "").split()}
        items |= {f"{name}:{code}" for name, code in (("crime", crime), ("premise", premise)) if code is not None}
        for size in (1, 2, 3):
            counts.update(combinations(sorted(items), size))
    expected = {}
    for found, n in counts.items():
        if len(found) > 1 and n >= max(least, associations.MIN_SHARE * len(rows)):
            chance = 1.0
            for item in found:
                chance *= counts[item,] / len(rows)
            expected[(*found, None)[:3]] = n, pytest.approx(n / len(rows) / chance)
    result = {tuple(r)[:3]: (r["incident_count"], r["lift"]) for r in associations.frequent_sets(incidents, least).collect()}
    assert result == expected and expected


def test_incidents_are_not_joined_with_each_other_to_count_sets(spark, capsys):
    # Reports made up for the test.
    rows = [(510, 101, "3004 3008 3030")] * 6
    incidents = spark.createDataFrame(rows, "crime_code int, premise_code int, mo_codes string")
    found = associations.frequent_sets(incidents)
    assert found.where("item_3 IS NULL").count() == 10 and found.where("item_3 IS NOT NULL").count() == 10
    found.explain()
    assert "Generate" not in capsys.readouterr().out

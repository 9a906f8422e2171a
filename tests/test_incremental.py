"""Incremental preprocessing and current-version merges give the same table however
the input is split into batches, and survive interrupted runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadlens.operators.versions import VERSION_COLUMNS
from roadlens.plans import incremental
from roadlens.plans.incidents import clean_incidents
from roadlens.sources import tables, versioned
from tests.oracle import assert_matches


def _cuts(raw, n):
    """``n - 1`` arrival-time cut points splitting the feed into ``n`` increments."""
    stamps = sorted(r[0] for r in raw.select("ingest_ts").where("ingest_ts IS NOT NULL").collect())
    return [stamps[len(stamps) * i // n] for i in range(1, n)]


def _visible(raw, cut):
    return raw.where(F.col("ingest_ts").isNull() | (F.col("ingest_ts") <= F.lit(cut)))


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("increments", [1, 3, 5])
def test_incremental_equals_one_shot(spark, small_dir, scratch, increments):
    raw = tables.collision_reports(spark, small_dir)
    table = f"{scratch}/processed"
    cuts = _cuts(raw, increments) if increments > 1 else []
    for cut in cuts:
        incremental.process_new_reports(_visible(raw, cut), table)
    incremental.process_new_reports(raw, table)
    _same_multiset(incremental.read_processed(spark, table), clean_incidents(raw))


def test_rerun_and_interrupted_run_do_not_repeat_rows(spark, small_dir, scratch):
    raw = tables.collision_reports(spark, small_dir)
    table = f"{scratch}/processed"
    (cut,) = _cuts(raw, 2)
    incremental.process_new_reports(_visible(raw, cut), table)
    # A run that died while writing: a folder without a commit marker.
    os.makedirs(f"{table}/batch=29990101T000000000000-deadbeef")
    with open(f"{table}/batch=29990101T000000000000-deadbeef/part-0.parquet", "w") as fh:
        fh.write("partial")
    incremental.process_new_reports(_visible(raw, cut), table)
    incremental.process_new_reports(raw, table)
    incremental.process_new_reports(raw, table)
    _same_multiset(incremental.read_processed(spark, table), clean_incidents(raw))


def test_copies_split_across_increments_are_dropped(spark, scratch):
    from roadlens.schema import COLLISION_REPORTS

    t = dt.datetime(2020, 1, 1, 12, 0, 0)
    row = (1, "01/02/2020", "01/01/2020", 1730, 7, "X", 701, 1, "D", None, 30, "M", "W", 101,
           "STREET", "1 MAIN ST", None, 1.0, 2.0, t)
    other = (2,) + row[1:]
    first = spark.createDataFrame([row], COLLISION_REPORTS)
    second = spark.createDataFrame([row, other], COLLISION_REPORTS)
    table = f"{scratch}/processed"
    incremental.process_new_reports(first, table)
    incremental.process_new_reports(second, table)
    got = sorted(r.dr_number for r in incremental.read_processed(spark, table).collect())
    assert got == [1, 2]


@pytest.mark.parametrize("batches", [1, 4])
def test_latest_versions_any_split(spark, medium_dir, scratch, batches):
    raw = tables.collision_reports(spark, medium_dir)
    table = f"{scratch}/reports"
    cuts = _cuts(raw, batches) if batches > 1 else []
    lo = None
    for cut in cuts + [None]:
        part = raw
        if lo is not None:
            part = part.where(F.col("ingest_ts") > F.lit(lo))
        if cut is not None:
            part = part.where(F.col("ingest_ts").isNull() | (F.col("ingest_ts") <= F.lit(cut)))
        incremental.merge_latest_versions(part, table)
        lo = cut
    # Re-merging the last batch changes nothing.
    incremental.merge_latest_versions(raw.where(F.col("ingest_ts") > F.lit(lo)) if lo else raw, table)
    got = versioned.read_latest(spark, table)
    assert got.columns == VERSION_COLUMNS
    assert_matches(got, medium_dir, incremental.UPSERT_LATEST_VERSIONS_SQL)


@pytest.mark.parametrize("renames", [0, 1])
def test_merge_after_a_run_that_died_while_replacing_the_table(spark, small_dir, scratch, monkeypatch, renames):
    raw = tables.collision_reports(spark, small_dir)
    table = f"{scratch}/reports"
    parts = [raw.where(F.coalesce(F.col("dr_number"), F.lit(0)) % 3 == n) for n in range(3)]
    incremental.merge_latest_versions(parts[0], table)
    rename, done = versioned._rename, []

    def dies(*args):
        if len(done) == renames:
            raise OSError("the run dies here")
        done.append(args)
        rename(*args)

    with monkeypatch.context() as patched:
        patched.setattr(versioned, "_rename", dies)
        with pytest.raises(OSError, match="dies here"):
            incremental.merge_latest_versions(parts[1], table)
    incremental.merge_latest_versions(parts[2], table)
    for found in (versioned.read_latest(spark, table), spark.read.parquet(table)):
        assert_matches(found, small_dir, incremental.UPSERT_LATEST_VERSIONS_SQL)

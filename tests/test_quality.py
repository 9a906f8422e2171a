"""Profiling, validation and directory reports against DuckDB SQL."""

import pytest

from roadlens import queries
from roadlens.operators import directory
from roadlens.plans import delays, quality
from roadlens.plans.incidents import with_incidents
from tests.oracle import assert_matches

RAW_ORDERED = [
    (queries.table_summary, quality.TABLE_SUMMARY_SQL),
    (queries.null_profile, quality.NULL_PROFILE_SQL),
    (queries.cleaning_audit, quality.CLEANING_AUDIT_SQL),
    (queries.validate_reports, quality.VALIDATE_REPORTS_SQL),
    (queries.area_spellings, quality.AREA_SPELLINGS_SQL),
]
RAW_UNORDERED = [(queries.quarantine_bad_rows, quality.QUARANTINE_BAD_ROWS_SQL)]
INCIDENT_ORDERED = [
    (queries.bureau_summary, directory.BUREAU_SUMMARY_SQL),
    (queries.district_hotspots, directory.DISTRICT_HOTSPOTS_SQL),
    (queries.reporting_delay_stats, delays.REPORTING_DELAY_STATS_SQL),
]
INCIDENT_UNORDERED = [(queries.enrich_areas, directory.ENRICH_AREAS_SQL)]


def _ids(cases):
    return [c[0].__name__ for c in cases]


@pytest.mark.parametrize("where", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", RAW_ORDERED, ids=_ids(RAW_ORDERED))
def test_raw_reports_match_sql(spark, request, where, query, sql):
    data_dir = request.getfixturevalue(where)
    assert_matches(query(spark, data_dir), data_dir, sql, ordered=True)


@pytest.mark.parametrize("where", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", RAW_UNORDERED, ids=_ids(RAW_UNORDERED))
def test_quarantine_matches_sql(spark, request, where, query, sql):
    data_dir = request.getfixturevalue(where)
    assert_matches(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("where", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", INCIDENT_ORDERED, ids=_ids(INCIDENT_ORDERED))
def test_directory_reports_match_sql(spark, request, where, query, sql):
    data_dir = request.getfixturevalue(where)
    assert_matches(query(spark, data_dir), data_dir, with_incidents(sql), ordered=True)


@pytest.mark.parametrize("query,sql", INCIDENT_UNORDERED, ids=_ids(INCIDENT_UNORDERED))
def test_enrich_matches_sql(spark, medium_dir, query, sql):
    assert_matches(query(spark, medium_dir), medium_dir, with_incidents(sql))


def test_sample_preview_rows_come_from_table(spark, medium_dir):
    from roadlens.sources import tables

    preview = queries.sample_preview(spark, medium_dir)
    rows = preview.collect()
    assert len(rows) == 5
    raw = tables.collision_reports(spark, medium_dir)
    assert preview.exceptAll(raw).count() == 0

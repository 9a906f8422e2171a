"""Each report equals its SQL statement, run by DuckDB over the same tables."""

import pytest

from roadlens import queries
from roadlens.plans import cube, flow, locations, selections, trends
from roadlens.plans.incidents import with_incidents
from tests.oracle import assert_matches

ORDERED = [
    (queries.flow_patterns, flow.FLOW_PATTERNS_SQL),
    (queries.flow_matrix, flow.FLOW_MATRIX_SQL),
    (queries.flow_matrix_mean, flow.FLOW_MATRIX_MEAN_SQL),
    (queries.location_stats, locations.LOCATION_STATS_SQL),
    (queries.congested_locations, locations.CONGESTED_LOCATIONS_SQL),
    (queries.congestion_summary, locations.CONGESTION_SUMMARY_SQL),
    (queries.top_areas, locations.TOP_AREAS_SQL),
    (queries.rank_locations, locations.RANK_LOCATIONS_SQL),
    (queries.rush_hour_hotspots, locations.RUSH_HOUR_HOTSPOTS_SQL),
    (queries.top_hotspots, locations.TOP_HOTSPOTS_SQL),
    (queries.top_hours_per_area, locations.TOP_HOURS_PER_AREA_SQL),
    (queries.rush_share_by_area, locations.RUSH_SHARE_BY_AREA_SQL),
    (queries.monthly_trend, trends.MONTHLY_TREND_SQL),
    (queries.yearly_summary, trends.YEARLY_SUMMARY_SQL),
    (queries.monthly_series, trends.MONTHLY_SERIES_SQL),
    (queries.series_stats, trends.SERIES_STATS_SQL),
    (queries.month_of_year, trends.MONTH_OF_YEAR_SQL),
    (queries.monthly_series_gapfilled, trends.MONTHLY_SERIES_GAPFILLED_SQL),
    (queries.rolling_monthly_average, trends.ROLLING_MONTHLY_AVERAGE_SQL),
    (queries.anomalous_days, trends.ANOMALOUS_DAYS_SQL),
]

UNORDERED = [
    (queries.weekday_names, flow.WEEKDAY_NAMES_SQL),
    (queries.year_over_year_by_area, trends.YEAR_OVER_YEAR_BY_AREA_SQL),
    (queries.report_cube, cube.REPORT_CUBE_SQL),
    (queries.filter_period, selections.FILTER_PERIOD_SQL),
    (queries.keyed_sample, selections.KEYED_SAMPLE_SQL),
]


@pytest.mark.parametrize("query,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_report_matches_sql(spark, medium_dir, query, sql):
    assert_matches(query(spark, medium_dir), medium_dir, with_incidents(sql), ordered=True)


@pytest.mark.parametrize("query,sql", UNORDERED, ids=[c[0].__name__ for c in UNORDERED])
def test_report_matches_sql(spark, medium_dir, query, sql):
    assert_matches(query(spark, medium_dir), medium_dir, with_incidents(sql))


@pytest.mark.parametrize("query,sql", ORDERED + UNORDERED, ids=[c[0].__name__ for c in ORDERED + UNORDERED])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches(query(spark, odd_dir), odd_dir, with_incidents(sql))

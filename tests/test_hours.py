import pytest

from roadlens import queries
from roadlens.plans import hours
from roadlens.plans.incidents import with_incidents
from tests.oracle import assert_matches

CASES = [
    (queries.hourly_distribution, hours.HOURLY_DISTRIBUTION_SQL),
    (queries.peak_hours, hours.PEAK_HOURS_SQL),
    (queries.hour_ranking, hours.HOUR_RANKING_SQL),
    (queries.hourly_profile, hours.HOURLY_PROFILE_SQL),
    (queries.daily_average_by_hour, hours.DAILY_AVERAGE_BY_HOUR_SQL),
    (queries.arrival_hour_profile, hours.ARRIVAL_HOUR_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hour_reports_match_sql(spark, medium_dir, query, sql):
    assert_matches(query(spark, medium_dir), medium_dir, with_incidents(sql), ordered=True)

from roadlens import queries
from roadlens.plans.incidents import CLEAN_INCIDENTS_SQL
from roadlens.schema import PROCESSED
from tests.oracle import assert_matches


def test_clean_incidents_schema(spark, small_dir):
    df = queries.clean_incidents(spark, small_dir)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [
        (f.name, f.dataType) for f in PROCESSED.fields
    ]


def test_clean_incidents_matches_sql(spark, medium_dir):
    assert_matches(queries.clean_incidents(spark, medium_dir), medium_dir, CLEAN_INCIDENTS_SQL)


def test_clean_incidents_odd_matches_sql(spark, odd_dir):
    assert_matches(queries.clean_incidents(spark, odd_dir), odd_dir, CLEAN_INCIDENTS_SQL)

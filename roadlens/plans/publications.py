"""Figures as they were published on earlier days, and what changed between publications.

A publication of a day shows every report number once, in the version that was current at the
end of that day. All of it follows from the history of versions, whose periods say when each was
current, so earlier tables are never rebuilt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.versions import version_history, version_rows
from roadlens.plans.incremental import VERSIONS_SQL, current_versions_sql

#: What a publication shows of a report; without its number, rows can repeat.
PUBLISHED = ["occurred_date", "hour", "area_name", "victim_age"]
OLD_PUBLICATION = dt.date(2023, 12, 31)
NEW_PUBLICATION = dt.date(2024, 12, 31)


def current_on(day: dt.date) -> Column:
    """Whether a version of the history was the current one at the end of ``day``."""
    begun = F.coalesce(F.col("valid_from").cast("date") <= F.lit(day), F.lit(True))
    return begun & F.coalesce(F.col("valid_to").cast("date") > F.lit(day), F.lit(True))


def counts_as_published(raw: DataFrame) -> DataFrame:
    """Reports per month end and area, as known on that day: as_of, area_name, report_count.

    A version adds one to its area from the month end after its arrival on, until that of its
    successor. The changes are summed per area and month, and only these few sums are added up
    over time. Months without a change repeat the last count.
    """
    first, last = raw.agg(*[F.trunc(f("ingest_ts").cast("date"), "month") for f in (F.min, F.max)]).first()
    begun, ended = (F.trunc(F.col(c).cast("date"), "month") for c in ("valid_from", "valid_to"))
    begins = F.struct(F.coalesce(begun, F.lit(first).cast("date")).alias("month"), F.lit(1).alias("change"))
    ends = F.struct(ended.alias("month"), F.lit(-1).alias("change"))
    changes = (
        version_history(version_rows(raw))
        .select("area_name", F.inline(F.array(begins, ends)))
        .where("month IS NOT NULL")
        .groupBy("area_name", "month")
        .agg(F.sum("change").alias("change"))
    )
    by_month = Window.partitionBy("area_name").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last).cast("date"))
    counts = changes.select(
        "area_name", "month", until.alias("until"), F.sum("change").over(by_month).alias("report_count")
    ).where("report_count > 0")
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    return counts.select("area_name", "report_count", months.alias("month")).select(
        F.last_day("month").alias("as_of"), "area_name", "report_count"
    )


def snapshot_changes(raw: DataFrame, old: dt.date = OLD_PUBLICATION, new: dt.date = NEW_PUBLICATION) -> DataFrame:
    """Rows added, removed and kept between two publications, with their numbers of copies.

    Both publications are counted in one pass over the history; nulls are equal.
    """
    counts = version_history(version_rows(raw)).groupBy(*PUBLISHED).agg(
        F.count_if(current_on(old)).alias("before"), F.count_if(current_on(new)).alias("after")
    )
    before, after = F.col("before"), F.col("after")
    changes = {"kept": F.least(before, after), "added": after - before, "removed": before - after}
    rows = F.array(*[F.struct(F.lit(name).alias("change"), n.alias("copies")) for name, n in changes.items()])
    return counts.select(*PUBLISHED, F.inline(rows)).where("copies > 0").select("change", *PUBLISHED, "copies")


# DuckDB SQL for the counts at each month end: current versions picked anew for every month.
COUNTS_AS_PUBLISHED_SQL = f"""
WITH versions AS ({VERSIONS_SQL}),
months AS (
  SELECT last_day(CAST(m AS DATE)) AS as_of
  FROM (SELECT unnest(generate_series(date_trunc('month', min(ingest_ts)), date_trunc('month', max(ingest_ts)), INTERVAL 1 MONTH)) AS m
        FROM collision_reports)
)
SELECT as_of, area_name, count(*) AS report_count FROM (
  SELECT as_of, dr_number, last(area_name ORDER BY ingest_ts NULLS FIRST, area_id DESC NULLS FIRST, area_name DESC NULLS FIRST) AS area_name
  FROM months JOIN versions ON ingest_ts IS NULL OR CAST(ingest_ts AS DATE) <= as_of
  GROUP BY as_of, dr_number
) GROUP BY as_of, area_name
"""


def _publication_sql(day: dt.date) -> str:
    known = f"ingest_ts IS NULL OR CAST(ingest_ts AS DATE) <= DATE '{day}'"
    return f"SELECT {', '.join(PUBLISHED)}, count(*) AS n FROM ({current_versions_sql(known)}) GROUP BY ALL"


# DuckDB SQL for the change file between the two publications.
SNAPSHOT_CHANGES_SQL = f"""
WITH before AS ({_publication_sql(OLD_PUBLICATION)}), after AS ({_publication_sql(NEW_PUBLICATION)}),
counts AS (
  SELECT {', '.join(PUBLISHED)}, sum(o) AS o, sum(n) AS n
  FROM (SELECT * EXCLUDE n, n AS o, 0 AS n FROM before UNION ALL SELECT * EXCLUDE n, 0 AS o, n FROM after)
  GROUP BY ALL
)
SELECT change, {', '.join(PUBLISHED)}, CAST(copies AS BIGINT) AS copies FROM (
  SELECT 'kept' AS change, *, least(o, n) AS copies FROM counts
  UNION ALL SELECT 'added', *, n - o FROM counts
  UNION ALL SELECT 'removed', *, o - n FROM counts
) WHERE copies > 0
"""

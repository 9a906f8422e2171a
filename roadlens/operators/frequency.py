"""The counting core every report is made of.

Counts are grouped aggregations, which Spark runs as a partial aggregate in each
map task followed by one shuffle of at most one row per key and task; a hot key
(one area holding a third of all rows) therefore costs no more shuffle than a
cold one. Shares of the total use a scalar subquery over the aggregated counts,
so the total is one broadcast number rather than a second pass over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.numbers import percent_half_up


def count_by(
    df: DataFrame,
    keys: Sequence[str],
    name: str = "incident_count",
    timed_col: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Rows per distinct key combination; NULL keys form their own group.

    With ``timed_col``, also ``timed_count``: rows of the group where that
    column is not NULL. With ``weight``, each row counts ``weight`` times, so
    counts can be re-summed from a pre-aggregated table.
    """
    each = F.lit(1) if weight is None else F.col(weight)
    total = F.count if weight is None else F.sum
    aggs = [total(each).cast("long").alias(name)]
    if timed_col is not None:
        timed = total(F.when(F.col(timed_col).isNotNull(), each))
        aggs.append(F.coalesce(timed, F.lit(0)).cast("long").alias("timed_count"))
    return df.groupBy(*keys).agg(*aggs)


def total_of(counts: DataFrame, count_col: str = "incident_count") -> Column:
    """The sum of ``count_col`` over all rows, as a scalar-subquery column."""
    return counts.select(F.sum(count_col)).scalar()


def with_percentage(
    counts: DataFrame,
    total: Column,
    count_col: str = "incident_count",
    name: str = "percentage",
) -> DataFrame:
    """Add ``100 * count / total`` rounded half up to two decimals."""
    return counts.withColumn(name, percent_half_up(F.col(count_col), total))


def busiest_first(count_col: str, *keys: str) -> list[Column]:
    """Sort order: count descending, then each key ascending with NULLs last."""
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans this as a bounded top-k."""
    return df.orderBy(*order).limit(k)


def top_fraction(df: DataFrame, order: Sequence[Column], threshold: float) -> DataFrame:
    """The first ``floor(G * (1 - threshold))`` of the ``G`` rows, in ``order``.

    Meant for small reports (such as the 25 possible hour groups): it numbers
    the rows with one unpartitioned window.
    """
    keep = F.floor(F.count(F.lit(1)).over(Window.partitionBy()) * (1.0 - threshold))
    rn = F.row_number().over(Window.orderBy(*order))
    return (
        df.withColumns({"_rn": rn, "_keep": keep})
        .where(F.col("_rn") <= F.col("_keep"))
        .drop("_rn", "_keep")
        .orderBy(*order)
    )


def rank_by_count(df: DataFrame, count_col: str, tie_key: str) -> DataFrame:
    """Add ``rank_no``, ``dense_rank_no`` and ``row_no`` by count descending.

    ``row_no`` breaks ties by ``tie_key`` ascending. The ranking window is
    unpartitioned, so use it on reports whose size does not grow with the data.
    """
    by_count = Window.orderBy(F.col(count_col).desc())
    by_count_key = Window.orderBy(F.col(count_col).desc(), F.col(tie_key).asc_nulls_last())
    return df.withColumns(
        {
            "rank_no": F.rank().over(by_count).cast("int"),
            "dense_rank_no": F.dense_rank().over(by_count).cast("int"),
            "row_no": F.row_number().over(by_count_key).cast("int"),
        }
    )

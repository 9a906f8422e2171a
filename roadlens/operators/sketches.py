"""Bounded-memory summaries: heavy hitters by a mergeable Misra-Gries summary.

Each task keeps at most ``capacity`` counters for its rows (pandas inside
``mapInPandas``, one Arrow batch at a time) and emits them; the per-task
summaries are then summed by key with an ordinary grouped aggregation. A task's
summary undercounts any key by at most ``n_task / (capacity + 1)``, so the sum
undercounts by at most ``N / (capacity + 1)`` and never overcounts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summary_schema(key_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("key", key_type),
            T.StructField("estimate", T.LongType()),
            T.StructField("rows", T.LongType()),
        ]
    )


def misra_gries_batches(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Summarise one task's keys with at most ``capacity`` counters.

    Emits the surviving counters with ``rows`` NULL, and one row with a NULL
    key whose ``rows`` is the number of non-NULL keys the task saw.
    """
    counters = pd.Series(dtype="int64")
    seen = 0
    for pdf in batches:
        keys = pdf["key"].dropna()
        seen += len(keys)
        counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
        if len(counters) > capacity:
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    out = pd.DataFrame({"key": counters.index, "estimate": counters.values, "rows": pd.NA})
    total = pd.DataFrame({"key": [None], "estimate": [0], "rows": [seen]})
    yield pd.concat([out, total], ignore_index=True).astype({"estimate": "int64", "rows": "Int64"})


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Keys holding at least ``support`` of the non-NULL values, found in one pass.

    Returns ``(column, estimated_count)``: every key with at least
    ``support * N`` rows is listed, no key with fewer than
    ``(support - error) * N`` is, and each estimate lies between the true count
    minus ``error * N`` and the true count.
    """
    capacity = int(1.0 / error) + 1
    key_type = df.schema[column].dataType
    keys = df.select(F.col(column).alias("key"))
    summaries = keys.mapInPandas(
        lambda it: misra_gries_batches(it, capacity), _summary_schema(key_type)
    )
    # Small, and used twice: for the total and for the counts.
    summaries = summaries.checkpoint()
    n = summaries.select(F.sum("rows")).scalar()
    merged = (
        summaries.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.sum("estimate").cast("long").alias("estimated_count"))
    )
    return (
        merged.where(F.col("estimated_count") >= (support - error) * n)
        .select(F.col("key").alias(column), "estimated_count")
        .orderBy(F.col("estimated_count").desc(), F.col(column))
    )

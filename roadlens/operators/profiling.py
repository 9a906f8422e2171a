"""Profiling of a raw table: summary, null profile and cleaning audit.

Every profile is one aggregation pass over the table; per-column figures are
computed as one wide aggregate and turned into rows with ``unpivot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.numbers import percent_half_up
from roadlens.operators.cleaning import empty_row


def table_summary(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, short type name, and the table's row and column counts."""
    columns = F.array(
        *[
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(df.schema.fields, start=1)
        ]
    )
    return (
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.inline(columns), "row_count", F.lit(len(df.columns)).alias("column_count"))
        .orderBy("ordinal")
    )


def missing(f: T.StructField):
    """NULL, or NaN for floating-point columns."""
    c = F.col(f"`{f.name}`")
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame, top: int | None = None) -> DataFrame:
    """Columns with missing values (NULL, or NaN for floating point), worst first.

    ``null_percentage`` is the share of all rows, rounded half up. ``top``
    keeps only the first rows.
    """
    names = [f"c{i}" for i in range(len(df.columns))]
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(f)).alias(n) for f, n in zip(df.schema.fields, names)],
    )
    long = wide.unpivot("_rows", names, "_col", "null_count")
    labels = F.create_map(*[x for n, c in zip(names, df.columns) for x in (F.lit(n), F.lit(c))])
    out = (
        long.where(F.col("null_count") > 0)
        .select(
            labels[F.col("_col")].alias("column_name"),
            "null_count",
            percent_half_up(F.col("null_count"), F.col("_rows")).alias("null_percentage"),
        )
        .orderBy(F.col("null_count").desc(), F.col("column_name"))
    )
    return out.limit(top) if top is not None else out


def cleaning_audit(df: DataFrame) -> DataFrame:
    """Rows before, empty rows, exact copies removed, rows after and share removed.

    One aggregation by all columns gives every figure: the all-NULL group holds
    the empty rows, every other group is one distinct row.
    """
    groups = df.groupBy(*[f"`{c}`" for c in df.columns]).agg(
        F.count(F.lit(1)).alias("_n"), empty_row(df).alias("_empty")
    )
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum(F.when(F.col("_empty"), F.col("_n"))), F.lit(0)).alias("empty_rows"),
        F.count_if(~F.col("_empty")).alias("_distinct"),
    )
    return totals.select(
        F.col("rows_before").cast("long"),
        F.col("empty_rows").cast("long"),
        (F.col("rows_before") - F.col("empty_rows") - F.col("_distinct")).cast("long").alias("duplicates_removed"),
        F.col("_distinct").cast("long").alias("rows_after"),
        F.coalesce(
            percent_half_up(F.col("rows_before") - F.col("_distinct"), F.col("rows_before")),
            F.lit(0.0),
        ).alias("removed_percentage"),
    )


def preview(df: DataFrame, k: int = 5) -> DataFrame:
    """Any ``k`` rows of the table, unchanged."""
    return df.limit(k)

"""Projection helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, evaluated once per row.

    The values are produced by a generator (``inline`` of a one-element
    array). The optimizer does not copy generator output into filters pushed
    below it, whereas plain projected columns are copied into every pushed-down
    predicate that uses them; for expensive expressions (regular-expression
    splits, date parsing) that would repeat the work for every use.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))

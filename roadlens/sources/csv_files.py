"""CSV tables: read with a header (declared or inferred schema), with several
missing-value tokens, and write with a header.

Spark's CSV reader takes a single ``nullValue``; files written by other tools
mark missing values with several tokens (``NA``, ``N/A``, ``NULL``, ...), so
:func:`read_csv` maps every token in ``null_tokens`` to NULL after reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens read as missing by common data tools.
DEFAULT_NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "#N/A", "n/a", "<NA>", "None")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_tokens: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Read CSV files with a header.

    With ``schema`` the files are read as declared; without it Spark infers the
    types (one extra pass over the data). String fields equal to one of
    ``null_tokens`` become NULL before types are inferred, so a numeric column
    that holds some stays numeric. When tokens are given and a schema is declared,
    the file is read as text first and cast afterwards, so a token in a numeric
    column is NULL rather than a parse error.
    """
    reader = spark.read.option("header", "true").options(**options)
    if not null_tokens:
        if schema is None:
            return reader.option("inferSchema", "true").csv(path)
        return reader.schema(schema).csv(path)
    if schema is None:
        return _typed(_without_tokens(reader.csv(path), null_tokens))
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    df = reader.schema(text_schema).csv(path)
    return df.select(
        *[
            F.when(~F.col(f"`{f.name}`").isin(*null_tokens), F.col(f"`{f.name}`"))
            .try_cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ]
    )


def _without_tokens(text: DataFrame, null_tokens: Sequence[str]) -> DataFrame:
    return text.select(*[F.when(~F.col(f"`{c}`").isin(*null_tokens), F.col(f"`{c}`")).alias(c) for c in text.columns])


def _typed(text: DataFrame) -> DataFrame:
    """Text columns as bigint, double or timestamp where every value reads as one."""
    kinds = ("bigint", "double", "timestamp_ntz")
    if not text.columns:
        return text
    failures = text.agg(
        *[
            F.struct(
                F.count(F.col(f"`{c}`")).alias("n"),
                *[F.count_if(F.col(f"`{c}`").isNotNull() & F.col(f"`{c}`").try_cast(k).isNull()).alias(k) for k in kinds],
            ).alias(f"c{i}")
            for i, c in enumerate(text.columns)
        ]
    ).first()
    chosen = [next((k for k in kinds if found["n"] and not found[k]), "string") for found in failures]
    return text.select(*[F.col(f"`{c}`").cast(k).alias(c) for c, k in zip(text.columns, chosen)])


def csv_writer(df: DataFrame, single_file: bool = False) -> DataFrameWriter:
    """A CSV writer with a header that keeps values exactly (no whitespace trimming).

    ``single_file`` writes one part file; use it only for small reports.
    """
    out = df.coalesce(1) if single_file else df
    return out.write.options(
        header="true",
        escape='"',
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        dateFormat="yyyy-MM-dd",
    )

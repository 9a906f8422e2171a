"""Cut a table into shards of bounded size by extendible hashing.

Every row has a 64-bit address: 32 bits from its key, then 32 bits of its own, so that
even rows that share a key can be told apart. A shard is a prefix of the address. Only
prefixes whose rows exceed the byte limit are extended by another bit; all others stay
whole. The directory lists the shards; a row belongs to the only one whose prefix its
address starts with. When data grow, shards that stay within the limit keep their prefix.

A null value counts no bytes. A single row above the limit gets a shard of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import new_folder, stored

ADDRESS_BITS = 64
#: Prefixes are extended by this many bits between two passes over the directory.
STRIDE = 8


def row_bytes(columns: list[str]) -> Column:
    """Bytes of a row's values as text."""
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)).cast("long") for c in columns]
    return reduce(lambda a, b: a + b, sizes)


def _prefix(address: Column, depth: Column | int) -> Column:
    """The first ``depth`` characters of an address written as binary digits."""
    return F.substring(address, F.lit(1), depth if isinstance(depth, Column) else F.lit(depth))


def build_directory(rows: DataFrame, limit: int, folder: str) -> DataFrame:
    """Shards of ``rows`` (``address`` and ``n_bytes``): prefix, depth, n_rows, n_bytes.

    Each pass sums the rows of the prefixes still too large by ``STRIDE`` more bits and
    rolls the sums up to every depth between, which shows where each split ends.
    """
    shards: list[DataFrame] = []
    open_rows, depth = rows, 0
    while True:
        last = depth + STRIDE
        cells = open_rows.groupBy(_prefix(F.col("address"), last).alias("cell")).agg(
            F.count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
        )
        levels = cells.select(
            F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth"), "cell", "n_rows", "n_bytes"
        )
        sums = stored(
            levels.groupBy(_prefix(F.col("cell"), F.col("depth")).alias("prefix"), "depth").agg(
                F.sum("n_rows").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
            ),
            f"{folder}/sums-{depth}",
        )
        fits = (F.col("n_bytes") <= limit) | (F.col("n_rows") == 1) | (F.col("depth") == ADDRESS_BITS)
        split = sums.where(~fits & (F.col("depth") < last)).select(
            F.col("prefix").alias("parent"), (F.col("depth") + 1).alias("depth")
        )
        parent = _prefix(F.col("prefix"), F.greatest(F.col("depth") - 1, F.lit(0)))
        children = sums.where(F.col("depth") > depth).withColumn("parent", parent)
        found = children.join(split, ["parent", "depth"], "left_semi").drop("parent")
        if depth == 0:
            found = found.unionByName(sums.where("depth = 0"))
        shards.append(found.where(fits))
        too_large = stored(sums.where(~fits & (F.col("depth") == last)).select("prefix"), f"{folder}/open-{last}")
        if too_large.isEmpty():
            return reduce(DataFrame.unionByName, shards)
        open_rows = open_rows.join(
            too_large, _prefix(F.col("address"), last) == F.col("prefix"), "left_semi"
        )
        depth = last


def assign_shards(
    docs: DataFrame, limit: int, key: str = "doc_id", sized: tuple[str, ...] = ("text",)
) -> DataFrame:
    """For every row: id, n_bytes, shard (its prefix in binary digits) and the shard's size.

    ``sized`` names the columns whose bytes count towards ``limit``.
    """
    folder = new_folder(docs.sparkSession, "sharding")

    def binary(value: Column) -> Column:
        return F.lpad(F.bin(value.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 32, "0")

    rows = stored(
        docs.select(F.col(key).alias("id"), row_bytes(list(sized)).alias("n_bytes")).withColumn(
            "address",
            F.concat(binary(F.xxhash64("id")), binary(F.xxhash64(F.monotonically_increasing_id()))),
        ),
        f"{folder}/rows",
    )
    directory = stored(build_directory(rows, limit, folder), f"{folder}/directory")
    depths = [row["depth"] for row in directory.select("depth").distinct().orderBy("depth").collect()]
    slots = F.explode(F.array(*[F.lit(d) for d in depths])) if depths else F.explode(F.array(F.lit(0)))
    shards = directory.select(
        F.col("prefix").alias("shard"), "depth", F.col("n_rows").alias("shard_rows"), F.col("n_bytes").alias("shard_bytes")
    )
    return (
        rows.select("id", "n_bytes", "address", slots.alias("depth"))
        .withColumn("shard", _prefix(F.col("address"), F.col("depth")))
        .join(shards, ["shard", "depth"])
        .select("id", "n_bytes", "shard", "shard_rows", "shard_bytes")
    )

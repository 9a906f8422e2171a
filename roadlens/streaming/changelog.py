"""An append-only change log for keyed streaming results.

Update-mode aggregations emit, in every micro-batch, the new value of each key
that changed. ``write_changes`` appends them to ``<table>/epoch=<batch id>-<run>``
with the batch id as a column; a batch id that already has a committed folder
is skipped, so a batch replayed after a restart is not written twice. The
current table is the value of each key from its latest batch.

Where the keys are known, the log is compacted from time to time: the current value of
every key goes to ``<table>/through=<batch id>-<run>``, and readers need only the newest
such folder and the batches after it. Reading then costs as much as the table is large,
however long the stream has run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens.sources import versioned

EPOCH_PREFIX = "epoch="
COMPACT_PREFIX = "through="

#: Batches between two compactions.
COMPACT_EVERY = 20


def _epoch_label(batch_id: int) -> str:
    return f"{EPOCH_PREFIX}{batch_id:012d}"


def _epoch(name: str) -> int:
    return int(name.partition("=")[2].partition("-")[0])


def write_changes(
    table_path: str, keys: Sequence[str] | None = None, compact_every: int = COMPACT_EVERY
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows to the change log.

    With ``keys``, every ``compact_every`` batches the log is compacted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        label = _epoch_label(batch_id)
        done = versioned.committed_children(spark, table_path, label)
        if done:
            return
        folder = f"{table_path.rstrip('/')}/{label}-{uuid.uuid4().hex[:8]}"
        batch.withColumn("_epoch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(folder)
        if keys and (batch_id + 1) % compact_every == 0:
            values = _latest(read_changes(spark, table_path, batch.schema), keys)
            values.write.parquet(f"{table_path.rstrip('/')}/{COMPACT_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    return write


def read_changes(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """Every committed change row, with its ``_epoch``; before a compaction, the last of each key."""
    compacted = versioned.committed_children(spark, table_path, COMPACT_PREFIX)[-1:]
    names = versioned.committed_children(spark, table_path, EPOCH_PREFIX)
    later = [n for n in names if not compacted or _epoch(n) > _epoch(compacted[0])]
    folders = [f"{table_path.rstrip('/')}/{n}" for n in compacted + later]
    if not folders:
        return spark.createDataFrame([], schema).withColumn("_epoch", F.lit(0).cast("long"))
    return spark.read.parquet(*folders)


def _latest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in changes.columns if c not in keys and c != "_epoch"]
    latest = F.max_by(F.struct(*values), F.col("_epoch")).alias("_v")
    return changes.groupBy(*keys).agg(latest, F.max("_epoch").alias("_epoch")).select(*keys, "_v.*", "_epoch")


def current(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest value of each key."""
    return _latest(changes, keys).drop("_epoch")

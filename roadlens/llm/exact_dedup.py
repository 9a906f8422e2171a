"""Exact de-duplication of texts with streaming state.

A stream of document fingerprints feeds a keyed state kept in RocksDB on the
executors' disks and in the checkpoint folder. The state never expires: for each
text digest it retains the identifier of the row that stays, its locator (the file and
the place in it where the row can be read again), and the number of rows seen. Wherever
a digest is hit more than once, the rows are read again by their locators and their full
texts are compared, so two texts that merely share a digest are never merged.

Texts are equal when identical, character by character. A null
text counts as empty; all empty texts are copies of each other. Among copies the row
with the largest identifier stays (null is smallest; of rows that share an identifier
as well, one stays).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.expressions import text_or_empty
from roadlens.llm.storage import new_folder, place_in_file, stored

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Locators are first looked up in a bitmap of this many bits (2 MB), which is broadcast.
FILTER_BITS = 1 << 24
_BITS_PER_ROW = 8 * 4096


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def update_state(spark: SparkSession, arrivals: str, state: str) -> None:
    """Feed new files of ``arrivals`` into the state at ``state``.

    Files already seen are skipped, so after a failure or with new arrivals the same
    call continues from the last committed batch. Rows of a batch are counted per
    digest before the shuffle: a text with any number of copies is one row per task.
    """
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
        # Else every partition's store reserves megabytes of disk before it holds a row.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }.items():
        session.conf.set(key, value)
    (
        session.readStream.schema(session.read.parquet(arrivals).schema)
        .parquet(arrivals)
        .groupBy("digest")
        .agg(F.max(F.struct("id", "locator")).alias("keeper"), F.count("*").alias("group_size"))
        .writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", state)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_state(spark: SparkSession, state: str) -> DataFrame:
    """The retained entries: digest, keep_id, keep_locator and group_size."""
    keeper = F.col("value.max")
    return spark.read.format("statestore").load(state).select(
        F.col("key.digest").alias("digest"),
        keeper["id"].alias("keep_id"),
        keeper["locator"].alias("keep_locator"),
        F.col("value.count").alias("group_size"),
    )


def _read_again(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """The rows of ``texts`` at the locators in ``hits``, found without a shuffle.

    The broadcast bitmap has at most ``FILTER_BITS`` bits however many hits there
    are; a wrongly passed row costs time and changes no result.
    """
    slot = F.pmod(F.xxhash64("locator"), F.lit(FILTER_BITS))
    bitmap = (
        hits.select((slot + 1).alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    )
    place = (slot % _BITS_PER_ROW).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (
        texts.withColumn("bucket", F.floor(slot / _BITS_PER_ROW) + 1)
        .join(F.broadcast(bitmap), "bucket")
        .where(F.getbit(byte.cast("int"), place % 8) == 1)
        .drop("bucket", "bits")
    )


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    locator: Column | None = None,
) -> DataFrame:
    """For every row of ``docs``: id, locator, digest, keep_id, group_size and kept.

    ``locator`` is a column of ``docs`` that tells rows apart and is the same on every
    read, such as :func:`place_in_file` of a table. Without one, the texts are stored first.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "exact-dedup")
    columns = [F.col(id_col).alias("id"), text_or_empty(F.col(text_col)).alias("text")]
    if locator is None:
        texts = stored(docs.select(*columns), f"{folder}/texts")
        texts = texts.select("*", place_in_file(texts).alias("locator"))
    else:
        texts = docs.select(*columns, locator.alias("locator"))
    arrivals = stored(texts.select("id", digest(F.col("text")).alias("digest"), "locator"), f"{folder}/arrivals")
    update_state(spark, f"{folder}/arrivals", f"{folder}/state")
    hits = read_state(spark, f"{folder}/state").where("group_size > 1")
    found = stored(
        arrivals.join(hits, "digest", "left").select(
            "id",
            "locator",
            "digest",
            F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce(F.col("keep_locator") == F.col("locator"), F.lit(True)).alias("kept"),
        ),
        f"{folder}/found",
    )

    compared = _read_again(texts, found.where("group_size > 1")).select(digest(F.col("text")).alias("digest"), "text")
    mixed = stored(
        compared.distinct().groupBy("digest").count().where("count > 1").select("digest"), f"{folder}/mixed"
    )
    if mixed.isEmpty():
        return found
    shared = texts.withColumn("digest", digest(F.col("text"))).join(mixed, "digest", "left_semi")
    return found.join(mixed, "digest", "left_anti").unionByName(_resolve_by_text(shared, f"{folder}/resolved"))


def _resolve_by_text(shared: DataFrame, folder: str) -> DataFrame:
    """The same result for rows whose digest several different texts share."""
    rows = stored(shared, folder)
    classes = rows.groupBy("digest", "text").agg(
        F.max(F.struct("id", "locator")).alias("keeper"), F.count("*").alias("group_size")
    )
    return rows.join(classes, ["digest", "text"]).select(
        "id",
        "locator",
        "digest",
        F.col("keeper.id").alias("keep_id"),
        "group_size",
        (F.col("keeper.locator") == F.col("locator")).alias("kept"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, columns unchanged.

    Identifiers may repeat or be null: rows are told apart by their locators.
    """
    rows = stored(docs, f"{new_folder(docs.sparkSession, 'drop-copies')}/rows")
    place = f"place_{uuid.uuid4().hex}"
    rows = rows.withColumn(place, place_in_file(rows))
    found = find_copies(rows, id_col, text_col, locator=F.col(place))
    dropped = found.where(~F.col("kept")).select(F.col("locator").alias(place))
    return rows.join(dropped, place, "left_anti").select(docs.columns)

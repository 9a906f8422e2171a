"""Circumstances, report types and premises that occur together more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.text import UNICODE_SPACE_CLASS
from roadlens.session import run_dir

#: A set counts if it has this many incidents, and this share of all of them.
MIN_INCIDENTS = 5
MIN_SHARE = 0.0002


def incident_items() -> Column:
    """The different items of an incident, such as ``crime:910``, ``premise:101`` and ``mo:3004``."""
    codes = F.coalesce(F.split("mo_codes", f"{UNICODE_SPACE_CLASS}+"), F.array().cast("array<string>"))
    named = F.transform(F.filter(codes, lambda code: code != ""), lambda code: F.concat(F.lit("mo:"), code))
    single = [F.concat(F.lit(f"{name}:"), F.col(f"{name}_code").cast("string")) for name in ("crime", "premise")]
    return F.array_distinct(F.array_compact(F.concat(F.array(*single), named)))


def _items_after(items: str, place: str) -> Column:
    """The items of a list after the one at ``place``, counted from 0."""
    return F.slice(items, F.col(place) + 2, F.size(items))


def frequent_sets(incidents: DataFrame, min_incidents: int = MIN_INCIDENTS, min_share: float = MIN_SHARE) -> DataFrame:
    """Frequent pairs and triples of items: item_1, item_2, item_3, incident_count, lift.

    Sets grow step by step: only frequent items form pairs, and only pairs that are frequent
    form triples, as no set is more frequent than its parts. ``item_3`` is null for a pair.

    An incident's sets are formed from its own list, so incidents are never joined with each
    other. Only frequent items and pairs are sent to every task; ``min_share`` bounds their number,
    however many incidents there are.
    """
    spark = incidents.sparkSession
    folder = f"{run_dir(spark, 'code-sets')}/items"
    incidents.select(F.sort_array(incident_items()).alias("items")).write.parquet(folder)
    lists = spark.read.parquet(folder)
    n = lists.count()
    enough = F.col("incident_count") >= max(min_incidents, min_share * n)

    def frequent(sets: DataFrame, *columns: str) -> DataFrame:
        return sets.groupBy(*columns).agg(F.count("*").alias("incident_count")).where(enough).checkpoint()

    def only(sets: DataFrame, known: DataFrame, *columns: str) -> DataFrame:
        return sets.join(F.broadcast(known.toDF(*columns)), [*columns], "left_semi")

    items = frequent(lists.select(F.explode("items").alias("item")), "item")
    usual = items.select("item")
    first = only(lists.select("items", F.posexplode("items").alias("place", "item_1")), usual, "item_1")
    later = first.select("item_1", _items_after("items", "place").alias("later"))
    pairs = only(later.select("*", F.posexplode("later").alias("place", "item_2")), usual, "item_2")
    frequent_pairs = frequent(pairs, "item_1", "item_2")
    known = frequent_pairs.select("item_1", "item_2")
    triples = only(pairs, known, "item_1", "item_2").select(
        "item_1", "item_2", F.explode(_items_after("later", "place")).alias("item_3")
    )
    triples = only(only(triples, known, "item_2", "item_3"), known, "item_1", "item_3")
    columns = ["item_1", "item_2", "item_3"]
    found = frequent_pairs.withColumn("item_3", F.lit(None).cast("string")).unionByName(frequent(triples, *columns))
    for column in columns:
        share = items.select(F.col("item").alias(column), (F.col("incident_count") / n).alias(f"share_{column}"))
        found = found.join(share, column, "left")
    chance = F.col("share_item_1") * F.col("share_item_2") * F.coalesce("share_item_3", F.lit(1.0))
    return found.select(*columns, "incident_count", (F.col("incident_count") / n / chance).alias("lift"))

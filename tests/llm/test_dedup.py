"""Exact copies and near copies against brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from roadlens.llm import exact_dedup, simhash
from roadlens.llm.components import connected_components
from roadlens.llm.storage import new_folder, place_in_file


def copies_by_brute_force(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(text or "", []).append(key)
    return {key: (max(group), len(group), key == max(group)) for group in groups.values() for key in group}


@pytest.mark.parametrize("digest_length", [64, 1])
def test_exact_copies_match_brute_force_even_when_digests_collide(spark, digest_length):
    rows = [(n, text) for n, text in enumerate(["a", "b", "a", None, "", "c", "d", "e", "b", "a", "f", "A"] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact_dedup.find_copies(docs, digest=lambda t: F.substring(exact_dedup.sha256(t), 1, digest_length))
    assert {r["id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()} == copies_by_brute_force(rows)


def test_state_continues_with_new_arrivals(spark):
    folder = new_folder(spark, "state-test")
    schema = "id long, digest string, locator struct<file: string, number: long>"
    for ids in ([1, 2], [5, 3]):
        rows = [(n, "same", ("file", 10 * n)) for n in ids]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/arrivals")
        exact_dedup.update_state(spark, f"{folder}/arrivals", f"{folder}/state")
    (entry,) = exact_dedup.read_state(spark, f"{folder}/state").collect()
    assert (entry["keep_id"], entry["keep_locator"], entry["group_size"]) == (5, ("file", 50), 4)


def test_hits_are_read_again_by_their_locators(spark):
    folder = new_folder(spark, "locator-test")
    texts = [f"text {n % 70}" for n in range(100)]
    spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(5).write.parquet(folder)
    table = spark.read.parquet(folder)
    found = exact_dedup.find_copies(table, "id", locator=place_in_file(table))
    located = table.select("text", place_in_file(table).alias("locator"))
    assert {(r["id"], r["text"]) for r in found.join(located, "locator").collect()} == set(enumerate(texts))
    hits = found.where("group_size > 1").select("locator")
    assert sorted(r["text"] for r in exact_dedup._read_again(located, hits).collect()) == sorted(
        text for text in texts if texts.count(text) > 1
    )


def test_dropping_copies_keeps_columns_and_odd_rows(odd_docs):
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 5, 6, 7, 8]
    assert exact_dedup.drop_copies(odd_docs.limit(0)).count() == 0
    clashing = odd_docs.withColumnsRenamed({"source": "_metadata", "row": "locator"})
    assert exact_dedup.drop_copies(clashing).count() == kept.count()


def test_repeated_rows_leave_one_in_their_group(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    assert exact_dedup.find_copies(docs).where("kept").count() == 2


@pytest.mark.parametrize(
    "keep_one", [exact_dedup.drop_copies, lambda docs: simhash.keep_one_per_component(docs, 3, 3)]
)
def test_one_row_stays_when_identifiers_repeat_or_are_null(spark, keep_one):
    texts = {name: " ".join(f"{name}{n}" for n in range(40)) for name in "abcd"}
    ids = [(1, "a"), (1, "a"), (2, "b"), (3, "b"), (2, "c"), (3, "c"), (None, "d"), (None, "d")]
    docs = spark.createDataFrame([(n, texts[name]) for n, name in ids], "doc_id long, text string")
    assert sorted(r["text"] for r in keep_one(docs).collect()) == sorted(texts.values())


def test_masks_leave_out_any_three_bits():
    masks = [m & (2**64 - 1) for m in simhash.covering_masks(3)]
    rng = random.Random(5)
    for _ in range(20_000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not mask & bits for mask in masks)


def smallest_reachable(fingerprints, radius):
    parent = list(range(len(fingerprints)))

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in itertools.combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return [root(n) for n in range(len(fingerprints))]


def test_near_copies_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 7)  # so that buckets are split into blocks
    rng = random.Random(11)
    base = [f"w{rng.randrange(50)}" for _ in range(400)]
    texts = [None, "", " ", "One two THREE", "one two three"]
    for n in range(120):
        words = list(base) if n % 3 else [f"v{rng.randrange(10**6)}" for _ in range(40)]
        for _ in range(rng.randrange(12)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(simhash.near_duplicate_components(docs, 3, 3).collect())
    fingerprints = [r["fingerprint"] & (2**64 - 1) for r in found]
    assert fingerprints[:3] == [0, 0, 0] and fingerprints[3] == fingerprints[4]
    assert [r["component_id"] for r in found] == smallest_reachable(fingerprints, 3)


def test_near_copies_of_odd_and_empty_tables(odd_docs):
    kept = simhash.keep_one_per_component(odd_docs, 3, 3)
    assert kept.columns == odd_docs.columns and 0 < kept.count() < odd_docs.count()
    assert simhash.near_duplicate_components(odd_docs.limit(0), 3, 3).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links, new_folder(spark, "chain-test"))
    assert found.count() == 201 and found.select("component").distinct().count() == 1

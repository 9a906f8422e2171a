"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of
its word shingles. Two texts are linked if their fingerprints differ in at most
``radius`` bits; documents joined by links form a component.

Candidate search uses ``2 ** (radius + 1) - 1`` bit masks built from linear algebra
over bits: any ``radius`` bit positions are all left out by at least one mask. So every
pair within the radius agrees under some mask and no link can be missed.

A null text counts as empty. Texts without a word have fingerprint zero and are
compared like any other.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import connected_components
from roadlens.llm.storage import new_folder, stored, stored_with_key

BITS = 64
SEED = 42
#: Members of one bucket compared in one go; fuller buckets are split into blocks.
BLOCK = 1024

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Hashes whose bits are counted at once, to bound memory on very long texts.
_CHUNK = 1 << 15


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of ``text``; only the letters A-Z are lower-cased."""
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(_LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [
            digest(joined[a:b], SEED)
            for a, b in zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
        ],
        dtype="<u8",
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle: int, key_col: str | None = None
) -> DataFrame:
    """``id``, ``row`` and ``fingerprint`` (signed 64-bit) of every row.

    ``row`` is the row's value of ``key_col``, a unique number, or a number made up here.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    row = F.col(key_col) if key_col else F.monotonically_increasing_id()
    return docs.select(
        F.col(id_col).alias("id"),
        row.alias("row"),
        fingerprints(F.col(text_col).cast("string")).alias("fingerprint"),
    )


def covering_masks(radius: int, seed: int = SEED) -> list[int]:
    """Masks (signed 64-bit) such that any ``radius`` positions are zero in one of them.

    Each position gets a random vector of ``radius + 1`` bits. For each non-zero
    vector v a mask keeps the positions whose vector has an odd number of bits in
    common with v. ``radius`` vectors never span the whole space, so some v is
    orthogonal to all of them.
    """
    rng = random.Random(seed)
    dims = radius + 1
    vectors = [rng.randrange(1, 1 << dims) for _ in range(BITS)]
    masks = []
    for v in range(1, 1 << dims):
        mask = sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() & 1)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def spanning_links(members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same members as all pairs within ``radius`` would.

    Grows one component after another: each member taken up is compared with those
    not yet reached, so at most ``len(members) - 1`` links come out.
    """
    left = np.unique(members.astype(np.int64)).view(np.uint64)
    sources, targets = [], []
    queue: list[np.uint64] = []
    while len(left):
        if not queue:
            queue.append(left[0])
            left = left[1:]
        node = queue.pop()
        near = np.bitwise_count(left ^ node) <= radius
        if near.any():
            found = left[near]
            queue.extend(found)
            sources.append(np.full(len(found), node))
            targets.append(found)
            left = left[~near]
    if not sources:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(sources).view(np.int64), np.concatenate(targets).view(np.int64)


def fingerprint_links(fingerprints: DataFrame, radius: int, folder: str) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints that connect every near pair.

    Buckets with more than ``BLOCK`` members are cut into blocks by hash, and each
    pair of blocks is compared in a cell of its own, so no task gets a whole bucket and
    every pair still meets.
    """
    masks = F.array(*[F.struct(F.lit(n).alias("mask"), F.lit(m).alias("bits")) for n, m in enumerate(covering_masks(radius))])
    placed = fingerprints.select("fingerprint", F.explode(masks).alias("m")).select(
        "fingerprint", F.col("m.mask").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("m.bits")).alias("key")
    )
    sizes = placed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    full = stored(sizes.select("mask", "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), f"{folder}/buckets")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = (
        placed.join(full, ["mask", "key"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("mask", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch["members"]:
                a, b = spanning_links(members, radius)
                if len(a):
                    yield pd.DataFrame({"a": a, "b": b})

    return cells.select("members").mapInPandas(compare, "a long, b long")


def near_duplicate_components(
    docs: DataFrame,
    shingle: int = 5,
    radius: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    key_col: str | None = None,
) -> DataFrame:
    """For every row: id, fingerprint (signed 64-bit), component_id, row and kept.

    ``component_id`` is the smallest identifier in the row's component (null if it has
    none). One row of each component is ``kept``: one with that identifier. ``row`` is as
    in :func:`with_fingerprints`.
    """
    folder = new_folder(docs.sparkSession, "simhash")
    rows = stored(with_fingerprints(docs, id_col, text_col, shingle, key_col), f"{folder}/fingerprints")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(place).alias("first")), f"{folder}/distinct")
    links = fingerprint_links(distinct.select("fingerprint"), radius, folder)
    members = stored(connected_components(links, folder).withColumnRenamed("node", "fingerprint"), f"{folder}/members")
    linked = members.join(distinct, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first").alias("keeper"))
    named = members.join(smallest, "component").select("fingerprint", "keeper")
    classes = distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("keeper", "first").alias("keeper")
    )
    return rows.join(stored(classes, f"{folder}/classes"), "fingerprint").select(
        "id",
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
        "row",
        (F.col("keeper.row") == F.col("row")).alias("kept"),
    )


def keep_one_per_component(
    docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each component: one with the smallest identifier.

    Identifiers may repeat or be null: rows are told apart by a key of their own.
    """
    rows, key = stored_with_key(docs, new_folder(docs.sparkSession, "keep-one"))
    found = near_duplicate_components(rows, shingle, radius, id_col, text_col, key)
    dropped = found.where(~F.col("kept")).select(F.col("row").alias(key))
    return rows.join(dropped, key, "left_anti").select(docs.columns)

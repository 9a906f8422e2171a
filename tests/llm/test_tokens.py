"""Tokenisation against the reference libraries, and packing plans."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm import bpe, packing


@pytest.fixture(scope="module")
def multilingual(vocabularies):
    return os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")


def random_texts(n):
    rng = random.Random(3)
    pool = [*map(chr, range(0x250)), " ", "  ", "\n", " the", "ing", "'s", "漢", "́", "　", "\U0001f600", "\x85"]
    return ["".join(rng.choice(pool) for _ in range(rng.randrange(40))) for _ in range(n)]


def test_transducer_equals_plain_merging(multilingual):
    codec = bpe.codec(multilingual)
    expected = tiktoken.Encoding(
        "expected", pat_str=bpe.PIECES, mergeable_ranks=codec.transducer.ranks, special_tokens={}
    )
    for text in [*random_texts(3000), "=-" * 3000, "漢字" * 900, "ab" * 5000]:
        assert codec.encode(text) == expected.encode_ordinary(text)


def test_stream_decoding_joins_cut_characters(multilingual):
    codec = bpe.codec(multilingual)
    for text in random_texts(300):
        assert "".join(codec.decode([token] for token in codec.encode(text))) == text


def test_columns_round_trip_odd_texts(odd_docs, multilingual):
    ids = odd_docs.withColumn("ids", bpe.encode(F.col("text"), multilingual))
    back = ids.withColumn("back", bpe.decode(F.col("ids"), multilingual)).collect()
    assert all(r["back"] == (r["text"] or "") for r in back)
    both = odd_docs.select("text", bpe.round_trip(F.col("text"), multilingual).alias("both")).select("text", "both.*")
    assert sorted(map(repr, both.collect())) == sorted(
        map(repr, ids.select("text", "ids", bpe.decode(F.col("ids"), multilingual).alias("decoded")).collect())
    )


def test_round_trip_keeps_all_rows_of_large_batches(spark, multilingual):
    docs = spark.range(0, 3000, 1, 2).select(F.concat(F.lit("text "), F.col("id").cast("string")).alias("text"))
    both = docs.select("text", bpe.round_trip(F.col("text"), multilingual).alias("both"))
    assert both.where("text = both.decoded").count() == 3000


@pytest.mark.parametrize("capacity", [10, 64, 1024])
def test_plans_place_every_piece_once(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        counts = {rng.randrange(1, capacity + 1): rng.randrange(1, 30) for _ in range(rng.randrange(40))}
        left = dict(counts)
        patterns = packing.reduce_by_dominance(left, capacity) + packing.best_fit(left, capacity)
        placed = {}
        for contents, n in patterns:
            assert sum(size * each for size, each in contents) <= capacity
            for size, each in contents:
                placed[size] = placed.get(size, 0) + each * n
        assert placed == counts


def test_dominance_fixes_perfect_pairs_and_lone_pieces():
    counts = {9: 1, 6: 2, 4: 3}
    fixed = packing.reduce_by_dominance(counts, 10)
    assert (((9, 1),), 1) in fixed and (((6, 1), (4, 1)), 2) in fixed


def test_documents_are_packed_whole(odd_docs, vocabularies):
    ranks = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    found = packing.pack_documents(odd_docs, ranks, capacity=256).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for row in odd_docs.collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        pieces = found[found["id"] == row["doc_id"]].sort_values("piece")
        assert pieces["length"].sum() == len(ids) and set(pieces["length"][1:]) <= {256}
        for piece in pieces.itertuples():
            part = np.array(ids[piece.start : piece.start + piece.length], dtype="<u4")
            assert zlib.crc32(part.tobytes()) == piece.ids_crc32
    placed = found.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    assert (before == placed["offset"]).all() and placed.groupby("sequence_id")["length"].sum().max() <= 256
    assert packing.pack_documents(odd_docs.limit(0), ranks).count() == 0

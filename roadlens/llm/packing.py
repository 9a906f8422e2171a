"""Packing documents into training sequences of fixed capacity.

Each document becomes its token ids and an end token. Only documents longer than a
sequence are cut: into whole sequences, after a first piece that holds the remainder.
The pieces are then packed into as few sequences as possible:

1. Sizes are whole numbers up to the capacity, so the instance is a histogram.
2. Dominance reduction (Martello and Toth): where no choice of other pieces can fill the
   space beside a piece better than one single piece does, that pair is in some best
   packing and is fixed. The remaining instance shrinks, and the test is repeated.
3. Best fit, largest first, packs the rest.

The plan made from the histogram says how many sequences get which sizes. Pieces take
their places by their rank among the pieces of equal size, counted in parallel.

A null text counts as empty; its document is the end token alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.bpe import PIECES, parse_ranks
from roadlens.llm.storage import new_folder, stored
from roadlens.llm.word_cache import CachedEncoder

#: A kind of sequence: the sizes in it, as (size, how many), and how many such sequences.
Pattern = tuple[tuple[tuple[int, int], ...], int]


@lru_cache(maxsize=4)
def encoder(ranks_path: str) -> CachedEncoder:
    """The encoder of a rank file, kept by each Python process that uses it."""
    with open(ranks_path, "rb") as lines:
        encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=parse_ranks(lines), special_tokens={})
    return CachedEncoder(encoding.encode_ordinary)


def token_pieces(
    docs: DataFrame, ranks_path: str, capacity: int, end_token: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of every document: id, piece, start, length and the CRC-32 of its ids."""
    end = np.array([end_token], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks_path)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = memoryview(encode(text or "") + end)
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((key, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long")


def _reachable(sizes: list[int], capacity: int) -> int:
    """Bit s is set if pieces of the given sizes, repeated at will, can sum to s."""
    full, sums = (1 << (capacity + 1)) - 1, 1
    for size in sizes:
        step = size
        while step <= capacity:
            sums |= (sums << step) & full
            step *= 2
    return sums


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Fix sequences that some best packing contains; take their pieces out of ``counts``.

    A piece of size s with the largest partner p that fits is fixed if no pieces left can
    sum to more than p in the space beside s: whatever a packing puts there could be
    swapped with p. Without any partner that fits, s stands alone.
    """
    fixed: list[Pattern] = []
    changed = True
    while changed:
        changed = False
        sums = _reachable([s for s, n in counts.items() if n], capacity)
        for size in sorted(counts, reverse=True):
            n = counts[size]
            if not n:
                continue
            space = capacity - size
            best_sum = (sums & ((1 << (space + 1)) - 1)).bit_length() - 1
            if best_sum == 0:
                fixed.append((((size, 1),), n))
                counts[size] = 0
                changed = True
            elif counts.get(best_sum, 0):
                pairs = n // 2 if best_sum == size else min(n, counts[best_sum])
                if pairs:
                    fixed.append((((size, 2),) if best_sum == size else ((size, 1), (best_sum, 1)), pairs))
                    counts[size] -= pairs
                    counts[best_sum] -= pairs
                    changed = True
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Largest first, each piece into the fullest sequence with room for it.

    Sequences filled alike are handled together, so the work depends on the number of
    sizes, not of pieces.
    """
    by_space: dict[int, list[Pattern]] = {}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            space = min((s for s in by_space if s >= size), default=None)
            contents, n = by_space[space].pop() if space is not None else ((), left)
            if space is not None and not by_space[space]:
                del by_space[space]
            room = capacity if space is None else space
            each = min(room // size, left)
            filled = min(n, left // each)
            if n > filled and space is not None:
                by_space.setdefault(space, []).append((contents, n - filled))
            by_space.setdefault(room - each * size, []).append(((*contents, (size, each)), filled))
            left -= each * filled
    return [pattern for patterns in by_space.values() for pattern in patterns]


def plan_places(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each size go, as runs of ranks.

    Of a run's pieces, ``each`` after another share a sequence, from ``first_sequence`` on,
    and lie there one behind the other from ``offset`` on.
    """
    counts = dict(counts)
    patterns = reduce_by_dominance(counts, capacity) + best_fit(counts, capacity)
    taken: dict[int, int] = {}
    runs, sequence = [], 0
    for contents, n in patterns:
        offset = 0
        for size, each in contents:
            runs.append((size, taken.get(size, 0), each, sequence, offset))
            taken[size] = taken.get(size, 0) + each * n
            offset += size * each
        sequence += n
    return pd.DataFrame(runs, columns=["length", "first_rank", "each", "first_sequence", "offset"]).sort_values(
        ["length", "first_rank"], ignore_index=True
    )


def _ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, numbering those of equal length from 0.

    Pieces of a length are dealt over as many groups as there are shuffle partitions;
    each is numbered on its own, after those of the groups before it.
    """
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("length", "dealt")
        .agg(F.count("*").alias("n"))
        .select("length", "dealt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    own = F.row_number().over(Window.partitionBy("length", "dealt").orderBy("id", "piece"))
    return (
        dealt.withColumn("own", own)
        .join(offsets, ["length", "dealt"])
        .withColumn("rank", F.col("own") - 1 + F.col("before"))
        .drop("dealt", "own", "before")
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with a column ``length``) with their ``sequence_id`` and ``offset``."""
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = plan_places(histogram, capacity)
    starts = (runs["length"].to_numpy(np.int64) << 48) + runs["first_rank"].to_numpy(np.int64)
    each, first, offset = (runs[c].to_numpy(np.int64) for c in ("each", "first_sequence", "offset"))

    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, (lengths.to_numpy(np.int64) << 48) + ranks.to_numpy(np.int64), "right") - 1
        within = ranks.to_numpy(np.int64) - (starts[run] & ((1 << 48) - 1))
        return pd.DataFrame(
            {
                "sequence_id": first[run] + within // each[run],
                "offset": offset[run] + within % each[run] * lengths.to_numpy(np.int64),
            }
        )

    placed = F.pandas_udf(place, "sequence_id long, offset long")
    return (
        _ranked(pieces)
        .withColumn("place", placed("length", "rank"))
        .select(*pieces.columns, F.col("place.sequence_id"), F.col("place.offset"))
    )


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    capacity: int = 1024,
    end_token: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise, cut and pack ``docs``: one row per piece with its sequence and offset there."""
    folder = new_folder(docs.sparkSession, "packing")
    pieces = stored(token_pieces(docs, ranks_path, capacity, end_token, id_col, text_col), f"{folder}/pieces")
    return pack(pieces, capacity)

"""Drop lines that several documents share, except in the first document.

A line's key is the line without white space at both ends and with the letters A-Z in
lower case. Fingerprints of all keys are dealt out by range and sorted by key, document
and position, so each task streams over its part and sees a key's first document before
all others. A very common line spreads over many tasks: ranges may cut through a key, and
the few lines at the cuts are settled by a small join at the end. What comes back are
compressed bitmaps of the lines that stay, one per document, not texts.

Documents are ordered by identifier (null is smallest), and those with the same identifier
by their row. A null or empty text is one empty line.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import new_folder, stored, stored_with_key

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def key_hashes(text: str | None, min_length: int) -> tuple[list[int], bytes]:
    """Positions of the lines with a key of at least ``min_length`` code points, and 16 bytes for each."""
    positions, hashes = [], []
    for position, line in enumerate((text or "").encode().translate(_LOWER).split(b"\n")):
        key = line.strip()
        if len(key) >= min_length and (key.isascii() or len(key.decode()) >= min_length):
            positions.append(position)
            hashes.append(xxhash.xxh3_128_digest(key))
    return positions, b"".join(hashes)


def _schema(docs: DataFrame, id_col: str) -> str:
    """Columns of a line: its document's identifier and row, its position, and its key's fingerprint."""
    kind = docs.schema[id_col].dataType.simpleString()
    return f"id {kind}, row long, position int, high long, low long"


def line_keys(docs: DataFrame, id_col: str, text_col: str, row_col: str, min_length: int) -> DataFrame:
    """One row per line that can be dropped."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [key_hashes(text.as_py(), min_length) for text in batch.column(2)]
            owners = pa.array(np.repeat(np.arange(len(found)), [len(positions) for positions, _ in found]))
            hashes = np.frombuffer(b"".join(part for _, part in found), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(owners),
                    batch.column(1).take(owners),
                    pa.array([position for positions, _ in found for position in positions], pa.int32()),
                    pa.array(hashes[:, 0]),
                    pa.array(hashes[:, 1]),
                ],
                ["id", "row", "position", "high", "low"],
            )

    return docs.select(id_col, row_col, F.col(text_col).cast("string")).mapInArrow(lines, _schema(docs, id_col))


def later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From one range of sorted lines: those that are not in the first document with their key.

    Lines of the first document come out as well, with ``settled`` false, where the key is the
    first or the last of the range: the same key may stand in the range before or after.
    """
    key, first_row, n_keys = None, -1, 0
    waiting: list[pa.RecordBatch] = []  # lines of the first document with the latest key
    for batch in batches:
        if not batch.num_rows:
            continue
        rows, high, low = (batch.column(n).to_numpy() for n in (1, 3, 4))
        opens = np.concatenate(([(high[0], low[0]) != key], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
        later = rows != np.concatenate(([first_row], rows[opens]))[np.cumsum(opens)]
        number = n_keys + np.cumsum(opens)
        yield _marked(batch, later, True)
        yield _marked(batch, ~later & (number == 1), False)
        if number[-1] > n_keys:
            waiting = []
        waiting.append(_marked(batch, ~later & (number == number[-1]) & (number > 1), False))
        key, n_keys = (high[-1], low[-1]), number[-1]
        if opens.any():
            first_row = rows[opens][-1]
    yield from waiting


def _marked(batch: pa.RecordBatch, chosen: np.ndarray, settled: bool) -> pa.RecordBatch:
    part = batch.filter(pa.array(chosen))
    return part.append_column("settled", pa.array(np.full(part.num_rows, settled)))


def repeated_lines(lines: DataFrame, folder: str) -> DataFrame:
    """``row`` and ``position`` of every line that an earlier document has too."""
    order = ["high", "low", "id", "row", "position"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema) + ", settled boolean"
    ranges = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ranges.mapInArrow(later_lines, schema), f"{folder}/found")
    at_cuts = found.where(~F.col("settled"))
    firsts = at_cuts.groupBy("high", "low").agg(F.min(F.struct("id", "row")).alias("first"))
    late = at_cuts.join(firsts, ["high", "low"]).where(F.col("row") != F.col("first.row"))
    return found.where("settled").select("row", "position").union(late.select("row", "position"))


def _pack(positions: list[int]) -> bytes:
    keep = np.ones(max(positions) // 8 * 8 + 8, dtype=bool)
    keep[positions] = False
    return zlib.compress(np.packbits(keep).tobytes())


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str = "row", min_length: int = 10
) -> DataFrame:
    """For each document that loses lines: ``row``, ``n_dropped`` and the bitmap ``keep``.

    ``row_col`` is a column of unique numbers. The bitmap has a bit per line, most significant
    first, 1 if the line stays. It ends with the byte of the last dropped line and is compressed by zlib.
    """

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_pack(positions.as_py()) for positions in batch], pa.binary())

    folder = new_folder(docs.sparkSession, "line-dedup")
    lines = stored(line_keys(docs, id_col, text_col, row_col, min_length), f"{folder}/lines")
    dropped = repeated_lines(lines, folder).groupBy("row").agg(F.collect_list("position").alias("positions"))
    return dropped.select("row", F.size("positions").cast("long").alias("n_dropped"), packed("positions").alias("keep"))


def kept_text(text: str | None, keep: bytes | None) -> str | None:
    """The lines of ``text`` that ``keep`` lets stay; all if it is null."""
    if keep is None or text is None:
        return text
    stays = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8)).tolist()
    return "\n".join(line for line, stay in zip(text.split("\n"), chain(stays, repeat(1))) if stay)


def apply_bitmap(text: Column, keep: Column) -> Column:
    """Each text without the lines that its bitmap drops; a null bitmap drops none."""

    @F.arrow_udf("string")
    def kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, bitmaps in batches:
            yield pa.array([kept_text(t.as_py(), k.as_py()) for t, k in zip(texts, bitmaps)], pa.string())

    return kept(text.cast("string"), keep)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 10
) -> DataFrame:
    """``docs`` with shared lines left in their first document only, and the new column ``n_dropped``.

    A column of that name is replaced.
    """
    rows, key = stored_with_key(docs, new_folder(docs.sparkSession, "drop-lines"))
    bitmaps = keep_bitmaps(rows, id_col, text_col, key, min_length)
    found = bitmaps.select(F.col("row").alias(key), F.struct("n_dropped", "keep").alias(f"{key}_found"))
    joined = rows.join(found, key, "left")
    return joined.withColumns(
        {
            text_col: apply_bitmap(F.col(text_col), F.col(f"{key}_found.keep")),
            "n_dropped": F.coalesce(f"{key}_found.n_dropped", F.lit(0)).cast("long"),
        }
    ).drop(key, f"{key}_found")

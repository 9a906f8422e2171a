"""Rank all documents for many search items at once.

A document scores by the items' terms it holds: rare terms weigh more, repeats count less
and less, and long documents need more repeats. Scores are whole numbers, so results do
not depend on the order of additions.

Many items share terms. Sets of terms that several items share are mined first and become
nodes of a graph, in which larger sets are built from smaller ones. For a block of documents
each node's partial score is added up once, and items combine the nodes they share. Every task
keeps its best documents per item, which are merged in two steps.

Terms are runs of digits, letters A-Z (in lower case) and characters beyond ASCII. A null text has none.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from roadlens.llm.storage import new_folder, stored

#: Items searched in one pass over the documents; more items take more passes.
ITEMS_AT_ONCE = 1000
#: Partial scores held at once by a task.
_CELLS = 2_000_000
#: Groups in which the results of all tasks are merged first.
_MERGERS = 64

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of ``text`` in order, in UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


def share_sets(items: Sequence[Sequence[int]], n_terms: int) -> tuple[list[np.ndarray], list[list[int]]]:
    """Mine the sets of terms that items share.

    Each round joins pairs of nodes (at first terms) that stand side by side in several items,
    the more frequent nodes first, into a new node. Returns the pairs of each round, whose nodes
    are numbered on from ``n_terms``, and the nodes that are left in each item.
    """
    items, rounds, n_nodes = [list(item) for item in items], [], n_terms
    while True:
        uses = Counter(chain.from_iterable(items))
        for item in items:
            item.sort(key=lambda node: (-uses[node], node))
        counts = Counter(chain.from_iterable(map(pairwise, items)))
        nodes: dict[tuple[int, int], int] = {}
        for item in items:
            at = 0
            while at + 1 < len(item):
                pair = item[at], item[at + 1]
                if counts[pair] > 1 and counts[pair] >= counts[tuple(item[at + 1 : at + 3])]:
                    item[at : at + 2] = [nodes.setdefault(pair, n_nodes + len(nodes))]
                at += 1
        if not nodes:
            return rounds, items
        rounds.append(np.array(list(nodes)))
        n_nodes += len(nodes)


@dataclass
class Queries:
    """A bounded number of items, ready to score documents."""

    weights: np.ndarray
    rounds: list[np.ndarray]
    nodes: np.ndarray
    starts: np.ndarray

    def scores(self, norms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Scores by item and document; ``sizes`` tells how many of the ``terms`` each document has."""
        owner = np.repeat(np.arange(len(sizes)), sizes)
        parts = np.zeros((len(self.weights) + sum(map(len, self.rounds)), len(sizes)), dtype=np.int64)
        parts[terms, owner] = self.weights[terms] * (10**9 * counts // (1000 * counts + 20 * norms[owner]))
        at = len(self.weights)
        for pairs in self.rounds:
            np.add(parts[pairs[:, 0]], parts[pairs[:, 1]], out=parts[at : at + len(pairs)])
            at += len(pairs)
        return np.add.reduceat(parts[self.nodes], self.starts, axis=0)

    @property
    def block(self) -> int:
        """Documents scored at once."""
        return max(1, _CELLS // (len(self.weights) + sum(map(len, self.rounds)) + len(self.nodes)))


class Best:
    """The ``k`` best documents of each item so far."""

    def __init__(self, n_items: int, k: int) -> None:
        self.k, self.floor, self.found = k, np.ones(n_items, dtype=np.int64), []
        self.room = 4 * k * n_items

    def add(self, ids: pa.Array, scores: np.ndarray) -> None:
        items, docs = np.nonzero(scores >= self.floor[:, None])
        columns = [pa.array(items), ids.take(pa.array(docs)), pa.array(scores[items, docs])]
        self.found.append(pa.table(columns, ["item", "id", "score"]))
        if sum(map(len, self.found)) > self.room:
            self.result()

    def result(self) -> pa.Table:
        """``item``, ``id`` and ``score``; equal scores go by ``id``, null last."""
        order = [("item", "ascending"), ("score", "descending"), ("id", "ascending")]
        table = pa.concat_tables(self.found).sort_by(order)
        items = table["item"].to_numpy()
        place = np.arange(len(items)) - np.searchsorted(items, items)
        full = items[place == self.k - 1]
        self.floor[full] = table["score"].to_numpy()[place == self.k - 1]
        table = table.filter(pa.array(place < self.k))
        self.found = [table]
        return table


def _postings(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """For documents with a term: ``id``, their number of terms ``n``, and which of the vocabulary they hold how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, text in enumerate(batch.column(1)):
                if words := terms_of(text.as_py()):
                    known = np.array([vocabulary[word] for word in words if word in vocabulary], dtype=np.int32)
                    rows.append((number, len(words), *np.unique(known, return_counts=True)))
            kept, sizes, terms, counts = zip(*rows) if rows else ((), (), (), ())
            ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            lists = [
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate([[], *part]), pa.int32())) for part in (terms, counts)
            ]
            ids = batch.column(0).take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "counts"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n long, terms array<int>, counts array<int>"
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(count, schema)


def _search(items: Sequence[Row], docs: DataFrame, k: int, id_col: str, text_col: str, folder: str) -> DataFrame:
    """``item`` (the item's place in ``items``), ``id``, ``score`` and ``rank``."""
    item_terms = [set(terms_of(item["text"])) for item in items]
    asked = [number for number, terms in enumerate(item_terms) if terms]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*item_terms)))}
    postings = stored(_postings(docs, id_col, text_col, vocabulary), f"{folder}/postings")
    n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))]
    rounds, nodes = share_sets([[vocabulary[term] for term in item_terms[number]] for number in asked], len(vocabulary))
    starts = np.cumsum([0, *map(len, nodes)])[:-1]
    queries = Queries(np.array(weights, dtype=np.int64), rounds, np.array(list(chain(*nodes)), dtype=np.int64), starts)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(asked), k)
        for batch in batches:
            for at in range(0, batch.num_rows if asked else 0, queries.block):
                ids, n, terms, counts = batch.slice(at, queries.block).columns
                norms = 50 + 50 * n.to_numpy() * n_docs // n_terms
                sizes = terms.value_lengths().to_numpy()
                found = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                best.add(ids, queries.scores(norms, sizes, *found))
        if best.found:
            table = best.result()
            numbers = pa.array(np.array(asked)[table["item"].to_numpy()], pa.int32())
            yield from table.set_column(0, "item", numbers).to_batches()

    kind = postings.schema["id"].dataType.simpleString()
    found = postings.mapInArrow(rank, f"item int, id {kind}, score long")
    by_score = [F.desc("score"), F.asc_nulls_last("id")]
    merger = F.pmod(F.xxhash64("id"), F.lit(_MERGERS))
    first = found.withColumn("rank", F.row_number().over(Window.partitionBy("item", merger).orderBy(*by_score)))
    merged = first.where(F.col("rank") <= k).withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*by_score)))
    return stored(merged.where(F.col("rank") <= k), f"{folder}/ranked")


def search(
    items: DataFrame,
    docs: DataFrame,
    k: int = 50,
    item_col: str = "item_id",
    item_text_col: str = "text",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each row of ``items``: item_id, rank, id and score.

    Only documents with a score above 0 count; equal scores go by ascending ``id``, null last.
    Items without a term have no results. Rows of ``items`` with the same identifier are
    searched one by one, each with ranks of its own.
    """
    spark, folder = items.sparkSession, new_folder(items.sparkSession, "search")
    asked = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    names = f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}"
    results = []
    for number, part in enumerate(batched(asked.toLocalIterator(), ITEMS_AT_ONCE)):
        ranked = _search(part, docs, k, id_col, text_col, f"{folder}/{number}")
        known = spark.createDataFrame([(place, item["item_id"]) for place, item in enumerate(part)], names)
        results.append(ranked.join(known, "item").select("item_id", "rank", "id", "score"))
    if not results:
        kind = docs.schema[id_col].dataType.simpleString()
        return spark.createDataFrame([], f"{names.removeprefix('item int, ')}, rank int, id {kind}, score long")
    return reduce(DataFrame.union, results)

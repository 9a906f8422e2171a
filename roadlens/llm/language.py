"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts in parallel; what reaches the driver
is one number per language and hash bucket. Scoring adds up the log-probabilities of a
text's n-grams for many texts at once in numpy.

A text without any letter, or a null text, gets the label ``und`` and score 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: n-grams of these lengths are hashed into 2 ** BUCKET_BITS buckets.
LENGTHS = (1, 2, 3)
BUCKET_BITS = 15
UNKNOWN = "und"
_LETTER = r"\p{L}"
#: Characters handled at once, which bounds the memory of very long texts.
_CHUNK = 1 << 18


def ngrams(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All n-grams of the lower-cased texts, as the number of the text and the bucket of each.

    They come in parts of about :data:`_CHUNK` characters. A longer text is cut, and a cut goes on
    far enough to hold the n-grams that start before its end.
    """
    held, size = [], 0
    for number, text in enumerate(texts):
        text = text.lower()
        for at in range(0, len(text), _CHUNK):
            part = text[at : at + _CHUNK + max(LENGTHS) - 1]
            held.append((number, part, min(_CHUNK, len(text) - at)))
            size += len(part)
            if size >= _CHUNK:
                yield from _hashed(held)
                held, size = [], 0
    if held:
        yield from _hashed(held)


def _hashed(parts: list[tuple[int, str, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same for parts given as text number, text and how many places an n-gram may start at."""
    numbers, texts, starts = zip(*parts)
    lengths = np.array([len(t) for t in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    places = np.arange(len(codes))
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - places
    allowed = places < np.repeat(ends - lengths + np.array(starts), lengths)
    owners = np.repeat(np.array(numbers), lengths)
    state = np.zeros(len(codes), dtype=np.uint64)
    for n in range(1, min(max(LENGTHS), len(codes)) + 1):
        count = len(codes) - n + 1
        state = (state[:count] + codes[n - 1 :] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        if n in LENGTHS:
            inside = (left[:count] >= n) & allowed[:count]
            yield owners[:count][inside], (state[inside] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class Model:
    """Languages, and for each the log-probabilities of all buckets."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The most likely language of each text and its probability.

        The batch is a sparse matrix of texts by buckets, held as the places of its entries; it is
        multiplied by the log-probabilities one language at a time.
        """
        totals = np.tile(self.prior, (len(texts), 1))
        for owners, buckets in ngrams(texts):
            for number, weights in enumerate(self.weights):
                totals[:, number] += np.bincount(owners, weights[buckets], len(texts))
        chances = np.exp(totals - totals.max(axis=1, keepdims=True))
        best = chances.argmax(axis=1)
        return [self.languages[b] for b in best], chances.max(axis=1) / chances.sum(axis=1)


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang", smoothing: float = 0.5) -> Model:
    """Learn from all rows with a label and a text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            codes, labels = pd.factorize(batch["label"])
            found = np.zeros(len(labels) << BUCKET_BITS, dtype=np.int64)
            for owners, buckets in ngrams(batch["text"]):
                found += np.bincount((codes[owners] << BUCKET_BITS) + buckets, minlength=len(found))
            for label, own, n in zip(labels, found.reshape(len(labels), -1), np.bincount(codes)):
                counts[label] = counts.get(label, 0) + own
                rows[label] = rows.get(label, 0) + n
        for label, own in counts.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"label": label, "bucket": [*used, -1], "n": [*own[used], rows[label]]})

    labelled = docs.select(F.col(label_col).alias("label"), F.col(text_col).alias("text")).dropna()
    totals = (
        labelled.mapInPandas(count, "label string, bucket int, n long")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(totals["label"].unique())
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    prior = np.zeros(len(languages))
    for number, language in enumerate(languages):
        own = totals[totals["label"] == language]
        seen = own[own["bucket"] >= 0]
        counts[number, seen["bucket"].to_numpy()] = seen["n"].to_numpy()
        prior[number] = np.log(own.loc[own["bucket"] == -1, "n"].sum())
    counts += smoothing
    return Model(languages, prior, np.log(counts / counts.sum(axis=1, keepdims=True)))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: id, lang_pred and score (the probability of lang_pred)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for texts in batches:
            found = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=range(len(texts)))
            known = np.flatnonzero(texts.notna()) if own.languages else []
            if len(known):
                found.loc[known, "lang"], found.loc[known, "score"] = own.score(texts.iloc[known].tolist())
            yield found

    text = F.col(text_col).cast("string")
    worded = F.when(text.rlike(_LETTER), text)
    return docs.select(F.col(id_col).alias("id"), predict(worded).alias("p")).select(
        "id", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )

"""Find personal data: e-mail and IP addresses, card and phone numbers.

Exact patterns with their checks give the sure findings. A skip-chain conditional random
field then looks at every token with a digit or an at sign. Its neighbours in the text
and all distant tokens with the same characters or digits share potentials, and loopy
message passing settles labels that agree across the document; so a number that the
patterns recognise once is also found where it is written differently. The field is
trained on the pattern findings of a bounded sample of documents, from features that do
not include the patterns' own checks. It only adds findings.

A null text counts as empty and has no findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.sampling import hashed_sample

KINDS = ("email", "ip", "card", "phone")
#: Label 0 is "no personal data".
LABELS = ("none", *KINDS)

_LOCAL = r"[A-Za-z0-9._%+-]"
_ADDRESS = rf"{_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
#: A run of address characters is only tried from its start, which keeps long runs linear.
_EMAIL = re.compile(rf"(?<!{_LOCAL}){_ADDRESS}")
_EMAIL_HERE = re.compile(_ADDRESS)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    at = 0
    while text.find("@", at) >= 0 and (found := _EMAIL_HERE.match(text, at) or _EMAIL.search(text, at)):
        yield "email", found.start(), found.end()
        at = found.end()


def pattern_spans(text: str) -> list[Span]:
    """The sure findings as (kind, start, end), by start and then kind."""
    spans = list(_emails(text))
    for found in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in found[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        if 12 <= len(number := _digits(found[0])) <= 19 and luhn(number):
            spans.append(("card", *found.span()))
    for found in _PHONE.finditer(text):
        if 9 <= len(_digits(found[0])) <= 15:
            spans.append(("phone", *found.span()))
    return sorted(spans, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


_MARK = re.compile(r"[0-9@]\S*")
_SPACE = re.compile(r"\s")


@dataclass
class Graph:
    """Tokens of one or more documents with their features and links."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    features: list[list[float]] = field(default_factory=list)
    chain: list[tuple[int, int]] = field(default_factory=list)
    skip: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> range:
        """Add the tokens of ``text``; returns their numbers."""
        first, end = len(self.spans), 0
        seen: dict[str, int] = {}
        for mark in _MARK.finditer(text):
            before = text[end : mark.start()]
            start = end + max((m.end() for m in _SPACE.finditer(before)), default=0) if before else mark.start()
            number, token = len(self.spans), text[start : mark.end()]
            touching = number > first and end > 0 and not text[end:start].strip()
            self.spans.append((start, mark.end()))
            self.features.append(token_features(token, touching))
            if touching:
                self.chain.append((number - 1, number))
            digits = _digits(token)
            key = digits if len(digits) >= 4 else token.strip(".,;:!?").lower()
            if key in seen:
                self.skip.append((seen[key], number))
            seen[key] = number
            end = mark.end()
        return range(first, len(self.spans))


def token_features(token: str, touching: bool) -> list[float]:
    """Binary features of a token's characters; ``touching``: only white space since the last token."""
    digits = len(_digits(token))
    core = token.strip("\"'.,;:!?#*$%&|<>")
    letters = any(c.isalpha() for c in core)
    return [
        1.0,
        "@" in core,
        "@" in core and "." in core.rpartition("@")[2],
        core.count(".") == 3 and not letters,
        core.count(".") in (1, 2),
        core.startswith("+"),
        "(" in core or ")" in core,
        "-" in core,
        letters,
        digits <= 3,
        4 <= digits <= 8,
        9 <= digits <= 11,
        12 <= digits <= 19 and not letters,
        digits > 19,
        touching,
    ]


@dataclass
class Field:
    """Weights of the random field; all zero before training."""

    unary: np.ndarray = field(default_factory=lambda: np.zeros((15, len(LABELS))))
    chain: np.ndarray = field(default_factory=lambda: np.zeros((len(LABELS),) * 2))
    skip: np.ndarray = field(default_factory=lambda: np.zeros((len(LABELS),) * 2))

    def marginals(self, graph: Graph, rounds: int = 30, tolerance: float = 1e-3) -> np.ndarray:
        """Probability of each label for each token, by damped sum-product message passing."""
        scores = np.asarray(graph.features, dtype=float).reshape(-1, 15) @ self.unary
        pairs = np.array(graph.chain + graph.skip, dtype=np.int64).reshape(-1, 2)
        weights = np.concatenate(
            [np.repeat(self.chain[None], len(graph.chain), 0), np.repeat(self.skip[None], len(graph.skip), 0)]
        )
        source = np.concatenate([pairs[:, 0], pairs[:, 1]])
        target = np.concatenate([pairs[:, 1], pairs[:, 0]])
        potential = np.concatenate([weights, weights.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(pairs))
        messages = np.zeros((len(source), len(LABELS)))
        for _ in range(rounds if len(pairs) else 0):
            belief = scores.copy()
            np.add.at(belief, target, messages)
            sent = _log_sum((belief[source] - messages[back])[:, :, None] + potential, axis=1)
            sent -= _log_sum(sent, axis=1)[:, None]
            change = np.abs(sent - messages).max()
            messages = (messages + sent) / 2
            if change < tolerance:
                break
        np.add.at(scores, target, messages)
        return np.exp(scores - _log_sum(scores, axis=1)[:, None])


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True, initial=-np.inf)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def _marked(text: str, spans: list[Span]) -> bytearray:
    """For each character the label of the finding that covers it."""
    labels = bytearray(len(text))
    for kind, start, end in spans:
        labels[start:end] = bytes([LABELS.index(kind)]) * (end - start)
    return labels


def fit(texts: list[str], steps: int = 500, penalty: float = 1e-4) -> Field:
    """Train on the pattern findings in ``texts`` by pseudo-likelihood.

    Each token's label is predicted from its features and its neighbours' labels, which
    gives the weights of tokens and links in one convex problem.
    """
    graph, labels = Graph(), []
    for text in texts:
        marked = _marked(text, pattern_spans(text))
        labels.extend(max(marked[slice(*graph.spans[number])]) for number in graph.add(text))
    model = Field()
    if not labels:
        return model
    x, y = np.asarray(graph.features, dtype=float), np.eye(len(LABELS))[labels]
    chain, skip = (np.array(p, dtype=np.int64).reshape(-1, 2) for p in (graph.chain, graph.skip))
    left, right, alike = (np.zeros_like(y) for _ in range(3))
    np.add.at(left, chain[:, 1], y[chain[:, 0]])
    np.add.at(right, chain[:, 0], y[chain[:, 1]])
    np.add.at(alike, skip[:, 1], y[skip[:, 0]])
    np.add.at(alike, skip[:, 0], y[skip[:, 1]])
    weights = (model.unary, model.chain, model.skip)
    squares = [np.full_like(w, 1e-12) for w in weights]
    for _ in range(steps):
        scores = x @ model.unary + left @ model.chain + right @ model.chain.T + alike @ model.skip
        miss = (y - np.exp(scores - _log_sum(scores, axis=1)[:, None])) / len(y)
        pull = alike.T @ miss
        slopes = (x.T @ miss, left.T @ miss + (right.T @ miss).T, pull + pull.T)
        for w, slope, square in zip(weights, slopes, squares):
            slope = slope - penalty * w
            square += slope**2
            w += 0.3 * slope / np.sqrt(square)
    return model


def field_spans(text: str, model: Field, sure: list[Span], threshold: float) -> list[Span]:
    """Findings of the field that touch none of the ``sure`` ones; neighbours of a kind are joined."""
    graph = Graph()
    graph.add(text)
    if not graph.spans:
        return []
    chances = model.marginals(graph)
    known = _marked(text, sure)
    added: list[Span] = []
    linked = {b for _, b in graph.chain}
    for number, ((start, end), chance) in enumerate(zip(graph.spans, chances)):
        label = int(chance.argmax())
        if not label or chance[label] < threshold or any(known[start:end]):
            continue
        if added and number in linked and added[-1][0] == LABELS[label] and graph.spans[number - 1][1] == added[-1][2]:
            added[-1] = (LABELS[label], added[-1][1], end)
        else:
            added.append((LABELS[label], start, end))
    return added


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 2000) -> Field:
    """Fit the field on at most ``sample`` documents of up to 20,000 characters, chosen by hash."""
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    marked = rows.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= 20_000))
    return fit([row["text"] for row in hashed_sample(marked, sample).collect()])


SPANS = "array<struct<kind:string,start:int,end:int,sure:boolean>>"


def find_personal_data(
    docs: DataFrame, model: Field, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.9
) -> DataFrame:
    """For every row: id and ``spans``, in code points, by start and kind.

    ``sure`` marks pattern findings; the others come from the field.
    """

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_all_spans(text or "", model, threshold) for text in texts], dtype=object)

    return docs.select(F.col(id_col).alias("id"), spans(F.col(text_col).cast("string")).alias("spans"))


def _all_spans(text: str, model: Field, threshold: float) -> list[dict]:
    sure = pattern_spans(text)
    marked = [(span, True) for span in sure] + [(span, False) for span in field_spans(text, model, sure, threshold)]
    marked.sort(key=lambda item: _order(item[0]))
    return [{"kind": k, "start": a, "end": b, "sure": known} for (k, a, b), known in marked]


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each finding replaced by its kind in brackets; overlapping ones by the first's."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=_order):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(
    docs: DataFrame, model: Field, text_col: str = "text", threshold: float = 0.9
) -> DataFrame:
    """``docs`` with all findings masked in ``text_col``; null texts stay null."""

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if t is None else _masked(t, model, threshold) for t in texts], dtype=object)

    return docs.withColumn(text_col, masked(F.col(text_col).cast("string")))


def _masked(text: str, model: Field, threshold: float) -> str:
    sure = pattern_spans(text)
    return mask(text, sure + field_spans(text, model, sure, threshold))

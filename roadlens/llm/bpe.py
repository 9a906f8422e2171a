"""Byte-level BPE as a finite-state transducer, with streaming decoding.

Encoding reads a piece byte by byte. The vocabulary's tokens, each free to start at any
byte, form a nondeterministic automaton; its deterministic states (the longest suffix
that may still grow into a token) and transitions are built when first needed. A
transition names the tokens that end at the byte just read.

Exactly one of them is the last token of the text so far: the longest that is compatible
with the last token where it starts. Two tokens are compatible if merging their joined
bytes gives just these two. Tokens are emitted once every token that may still grow
leaves them as they are, so the lookahead is bounded by the longest vocabulary entry.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.llm.word_cache import CachedEncoder, Recent

#: The usual split pattern of byte-level BPE vocabularies: contractions, words,
#: numbers and symbols with an optional space before them, and white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes read between two looks at which tokens are settled.
_STRIDE = 256
#: Most states remembered; then they are built anew.
_MAX_STATES = 1 << 18
#: Most token pairs remembered; a full table starts again empty.
_MAX_PAIRS = 1 << 18
#: Pieces, and chunks between spaces, in a generation of remembered ones.
_PIECES_KEPT = 1 << 18
_CHUNKS_KEPT = 1 << 19


def parse_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Vocabulary from lines of a base64 token and its rank, which is also its id."""
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class _State(dict):
    """A deterministic state: for each next byte the state after it and the last token up to there.

    It stands for the longest ``suffix`` of the text that may still grow into a token, and for the
    last tokens at its start, after each of its bytes and thus at its end.
    """

    def __init__(self, suffix: bytes, lasts: tuple[int, ...], transducer: Transducer) -> None:
        super().__init__()
        self.suffix, self.lasts, self.transducer = suffix, lasts, transducer

    def __missing__(self, byte: int) -> tuple[_State, int]:
        owner, grown = self.transducer, self.suffix + bytes((byte,))
        suffixes = [grown[at:] for at in range(len(grown))]
        endings = ((owner.ranks[suffix], self.lasts[-len(suffix)]) for suffix in suffixes if suffix in owner.ranks)
        token = next(token for token, before in endings if owner.before(token)[before])
        live = next((suffix for suffix in suffixes if suffix in owner.unfinished), b"")
        self[byte] = step = owner.state(live, (*self.lasts, token)[-len(live) - 1 :]), token
        return step


class _History(NamedTuple):
    """The merges that build a token, by rank, and its first and last part before each of them."""

    merges: list[int]
    firsts: list[bytes]
    lasts: list[bytes]
    whole: bool


class _Before(dict):
    """For one token: whether another can stand right before it; -1 is the start of the piece."""

    def __init__(self, token: int, transducer: Transducer) -> None:
        super().__init__()
        self.token, self.transducer = token, transducer

    def __missing__(self, before: int) -> bool:
        owner = self.transducer
        owner.make_room()
        self[before] = fits = owner.fits(before, self.token)
        return fits


class Transducer:
    """Turns the bytes of one piece into token ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.unfinished = {token[:n] for token in ranks for n in range(1, len(token))}
        self.states: dict[tuple[bytes, tuple[int, ...]], _State] = {}
        self.pairs: dict[int, _Before] = {}
        self.n_pairs = 0
        self.histories: dict[int, _History] = {}

    def state(self, suffix: bytes, lasts: tuple[int, ...]) -> _State:
        """The one state for these values; too many states are all forgotten first."""
        found = self.states.get((suffix, lasts))
        if found is None:
            if len(self.states) >= _MAX_STATES:
                for state in self.states.values():
                    state.clear()
                self.states.clear()
            found = self.states[suffix, lasts] = _State(suffix, lasts, self)
        return found

    def before(self, token: int) -> _Before:
        """The remembered pairs that end with ``token``."""
        if token not in self.pairs:
            self.pairs[token] = _Before(token, self)
        return self.pairs[token]

    def make_room(self) -> None:
        """Count one more pair; forget all of them when there are too many."""
        if self.n_pairs >= _MAX_PAIRS:
            for pairs in self.pairs.values():
                pairs.clear()
            self.n_pairs = 0
        self.n_pairs += 1

    def _history(self, token: int) -> _History:
        """How plain BPE, merging the adjacent pair of lowest rank each time, builds ``token``."""
        if token in self.histories:
            return self.histories[token]
        rank, none, text = self.ranks.get, len(self.ranks), self.tokens[token]
        parts = [text[i : i + 1] for i in range(len(text))]
        joined = [rank(text[i : i + 2], none) for i in range(len(text) - 1)]
        merges, firsts, lasts = [], [parts[0]], [parts[-1]]
        while joined and (best := min(joined)) < none:
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = rank(parts[at - 1] + parts[at], none)
            if at < len(joined):
                joined[at] = rank(parts[at] + parts[at + 1], none)
            merges.append(best)
            firsts.append(parts[0])
            lasts.append(parts[-1])
        self.histories[token] = history = _History([*merges, none], firsts, lasts, len(parts) == 1)
        return history

    def fits(self, before: int, token: int) -> bool:
        """Whether BPE over the joined bytes of both tokens gives just these two.

        Their merges run side by side, the lowest rank first and the leftmost of equals,
        until one across the border would come next.
        """
        right = self._history(token)
        if before < 0 or not right.whole:
            return right.whole
        left, none = self._history(before), len(self.ranks)
        i = j = 0
        while True:
            across = self.ranks.get(left.lasts[i] + right.firsts[j], none)
            if across < left.merges[i] and across <= right.merges[j] and across < none:
                return False
            if left.merges[i] == right.merges[j] == none:
                return True
            if left.merges[i] <= right.merges[j]:
                i += 1
            else:
                j += 1

    def _path(self, last: list[int], end: int) -> list[tuple[int, int]]:
        """The tokens up to ``end`` with the places where they end, last first."""
        path = []
        while end:
            path.append((end, last[end]))
            end -= len(self.tokens[last[end]])
        return path

    def _ids(self, last: list[int]) -> list[int]:
        """The tokens up to the end, in order."""
        ids, end, lengths = [], len(last) - 1, self.lengths
        while end:
            token = last[end]
            ids.append(token)
            end -= lengths[token]
        ids.reverse()
        return ids

    def _settle(self, last: list[int], suffix: bytes) -> tuple[list[int], list[int]]:
        """Split ``last`` into tokens that nothing can change any more and what remains."""
        end = len(last) - 1
        common = set(self._path(last, end))
        for at in range(len(suffix)):
            if suffix[at:] in self.unfinished:
                common &= set(self._path(last, end - len(suffix) + at))
        if not common:
            return [], last
        return [token for _, token in sorted(common)], last[max(common)[0] :]

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        state = self.state(b"", (-1,))
        ids: list[int] = []
        last = [-1]  # at each place since the last emitted token: the token that ends there
        for at in range(0, len(piece), _STRIDE):
            if at:
                settled, last = self._settle(last, state.suffix)
                ids += settled
            for byte in piece[at : at + _STRIDE]:
                state, token = state[byte]
                last.append(token)
        return ids + self._ids(last)


class Codec:
    """Encodes whole texts and decodes token streams for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES) -> None:
        self.transducer = Transducer(ranks)
        self._split = regex.compile(pattern).findall
        self._words_are_pieces = pattern == PIECES
        self._pieces = Recent(lambda piece: tuple(self.transducer.encode(piece.encode())), _PIECES_KEPT)
        self._cached = CachedEncoder(self._encode, _CHUNKS_KEPT)

    def _encode(self, text: str) -> Sequence[int]:
        if self._words_are_pieces and text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self._pieces[text]
        return tuple(chain.from_iterable(map(self._pieces.__getitem__, self._split(text))))

    def encode_to_bytes(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit numbers."""
        return self._cached(text)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self._cached(text), dtype="<u4").tolist()

    def decode(self, ids: Iterable[list[int]]) -> Iterator[str]:
        """Text of a stream of id lists; characters cut between lists come out whole."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for part in ids:
            yield decoder.decode(b"".join(map(self.transducer.tokens.__getitem__, part)))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    """The codec of a vocabulary file, kept by each Python process that uses it."""
    with open(path, "rb") as lines:
        return Codec(parse_ranks(lines))


def _few_rows(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The same rows in short arrays, so that results never pile up."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _id_lists(parts: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]) // 4
    values = np.frombuffer(b"".join(parts), dtype="<i4")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def encode(text: Column, vocabulary: str) -> Column:
    """The token ids of each whole text, without special tokens.

    ``vocabulary`` is the path of a rank file that is present on every machine.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_text = codec(vocabulary).encode_to_bytes
        for batch in _few_rows(texts):
            yield _id_lists([encode_text(text.as_py() or "") for text in batch])

    return ids(text.cast("string"))


def decode(ids: Column, vocabulary: str) -> Column:
    """The texts of token id arrays; bytes that are no valid UTF-8 become U+FFFD, null becomes empty."""

    @F.arrow_udf("string")
    def texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_stream = codec(vocabulary).decode
        for batch in _few_rows(arrays):
            yield pa.array(["".join(decode_stream(_slices(row))) for row in batch], pa.string())

    return texts(ids)


def round_trip(text: Column, vocabulary: str) -> Column:
    """The ``ids`` of each whole text and the text ``decoded`` from them, as a struct.

    Gives what :func:`encode` and then :func:`decode` give, with one Python process a
    task instead of two.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = codec(vocabulary)
        for batch in _few_rows(texts):
            ids = _id_lists([found.encode_to_bytes(text.as_py() or "") for text in batch])
            decoded = pa.array(["".join(found.decode(_slices(row))) for row in ids], pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return both(text.cast("string"))


def _slices(ids: pa.ListScalar, length: int = 1 << 14) -> Iterator[list[int]]:
    values = ids.values if ids.is_valid else []
    for at in range(0, len(values), length):
        yield values[at : at + length].to_pylist()

"""Fast whole-text tokenisation by remembering the tokens of space-separated chunks.

For split patterns that attach a single space to the word after it, a space between
two non-space characters always starts a new piece, so the chunk after it has the same
tokens wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from struct import Struct

import numpy as np

_RUN = re.compile(r"\s\s")
#: A space between two other characters; the pattern starts with the space to be found fast.
_LONE_SPACE = re.compile(r" (?<=\S )(?=\S)")
#: Longer texts are encoded anew each time.
_LONGEST = 48
_ENTRIES = 1 << 18
#: Packs as many token ids as its place in the list.
_PACK = [Struct(f"<{n}I").pack for n in range(32)]


class Recent(dict):
    """Results of ``compute`` for the texts seen lately, at most twice ``entries``.

    When full it starts a new generation; texts still in use move over from the last one.
    """

    def __init__(self, compute: Callable[[str], object], entries: int = _ENTRIES) -> None:
        super().__init__()
        self.compute, self.entries, self.older = compute, entries, {}

    def __missing__(self, text: str) -> object:
        result = self.older.get(text)
        if result is None:
            result = self.compute(text)
        if len(text) <= _LONGEST:
            if len(self) >= self.entries:
                self.older = dict(self)
                self.clear()
            self[text] = result
        return result


def _as_bytes(ids: Sequence[int]) -> bytes:
    return _PACK[len(ids)](*ids) if len(ids) < len(_PACK) else np.asarray(ids, dtype="<u4").tobytes()


class CachedEncoder:
    """Encodes like ``encode``, calling it only for chunks not seen lately."""

    def __init__(self, encode: Callable[[str], Sequence[int]], entries: int = _ENTRIES) -> None:
        self._first = Recent(lambda chunk: _as_bytes(encode(chunk)), entries)
        self._later = Recent(lambda chunk: _as_bytes(encode(" " + chunk)), entries)

    def __call__(self, text: str) -> bytes:
        """The token ids as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        runs = text[0] == " " or text[-1] == " " or _RUN.search(text)
        chunks = _LONE_SPACE.split(text) if runs else text.split(" ")
        later = map(self._later.__getitem__, chunks[1:])
        return self._first[chunks[0]] + b"".join(later)

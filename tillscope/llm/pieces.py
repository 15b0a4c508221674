"""Encoding texts by their distinct space-separated pieces.

Byte-level tokenizers split a text before every space that is followed by a
visible character, so the ids of a text are the ids of those pieces one after
another. A piece is encoded once and then looked up; only new pieces cost a
tokenizer call.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np

# Spaces after which a piece cannot start: next to other white space, or at the end.
LOOSE_SPACE = re.compile(r" (?!\S)")
PIECE_START = re.compile(r" (?=\S)")
# Texts are handled in runs of about this many characters, and about this many pieces are remembered by default.
RUN_CHARACTERS = 4_000_000
REMEMBERED = 200_000


class PieceEncoder:
    """Whole-text encoding on top of ``encode_new``, which encodes a list of new pieces.

    ``encode_new`` returns, for every piece, its ids as little-endian unsigned
    32-bit integers in a bytes object.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        self._encode_new = encode_new
        self._remembered = remembered
        self._known: dict[str, bytes] = {}
        self._first: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        run, size = [], 0
        for text in texts:
            run.append(text)
            size += len(text)
            if size >= RUN_CHARACTERS:
                yield from self._encode_run(run)
                run, size = [], 0
        yield from self._encode_run(run)

    def _encode_run(self, texts: list[str]) -> Iterator[bytes]:
        split = [PIECE_START.split(t) if LOOSE_SPACE.search(t) else t.split(" ") for t in texts]
        starts = [parts[0] for parts in split]
        for parts in split:
            del parts[0]
        used = set().union(*split)
        self._learn(self._known, used, " ")
        self._learn(self._first, set(starts), "")
        known = self._known.__getitem__
        for start, parts in zip(starts, split):
            yield self._first[start] + b"".join(map(known, parts))
        if len(self._known) > self._remembered:
            self._known = {piece: self._known[piece] for piece in used}
        self._first = {}

    def _learn(self, table: dict[str, bytes], pieces: set[str], before: str) -> None:
        new = list(pieces - table.keys())
        table.update(zip(new, self._encode_new([before + p for p in new])))


def as_ids(encoded: bytes) -> np.ndarray:
    return np.frombuffer(encoded, "<u4")

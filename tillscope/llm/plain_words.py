"""Encoding many short pieces of text with a byte-level tokenizer, quickly.

A tokenizer spends most of its time on a short piece before any merge: it maps
the text to the characters that stand for bytes, keeps track of where each came
from, and splits it into words. For pieces of Latin words and common
punctuation the split is known beforehand, so they are mapped and split here,
thousands at once, and the tokenizer's own model only merges them. All other
pieces take the tokenizer's usual way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tillscope.llm.pieces import PieceEncoder

# Letters up to U+02AF; a tokenizer's words of letters, of punctuation and single line breaks, one after another.
LATIN = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u02af"
PLAIN = re.compile(rf" ?[{LATIN}]++[.,;:!?]*+(?:\n[{LATIN}]++[.,;:!?]*+)*+")
PIECES_PER_TEXT = 1000
# A space before white space or at the end, where no word starts (Arrow's own classes know ASCII white space only).
LOOSE_SPACE = (
    r" (?:[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|\z)"
)


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: printable Latin-1 characters for themselves, then those from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(0x100 + n) for n, byte in enumerate(others)}


class PlainWordEncoder:
    """Encodes pieces of text, each for itself, with the byte-level tokenizer of ``tokenizer_json``."""

    def __init__(self, tokenizer_json: str):
        self._usual, self._words = (Tokenizer.from_str(tokenizer_json) for _ in range(2))
        self._usual.encode_special_tokens = self._words.encode_special_tokens = True
        # Zero bytes stand in no plain piece: mapped, they mark its end; as they are, they part words.
        self._words.pre_tokenizer = CharDelimiterSplit("\0")
        self._characters = byte_characters()
        self._end = self._characters[0]
        self._parted = re.compile(rf"[.,;:!?]+|{self._characters[10]}")
        ((self._end_id,),) = self._ids(self._words, [self._end])

    @staticmethod
    def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _mapped(self, pieces: list[str]) -> str:
        """All ``pieces`` in the characters of their bytes, words parted, the end of each but the last marked."""
        mapped = "\n\n".join(pieces).encode().decode("latin-1").translate(self._characters)
        line_break = self._characters[10]
        return self._parted.sub("\0\\g<0>\0", mapped.replace(line_break * 2, f"\0{self._end}\0"))

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        plain = [PLAIN.fullmatch(piece) is not None for piece in pieces]
        words = [piece for piece, is_plain in zip(pieces, plain) if is_plain]
        texts = [self._mapped(words[i : i + PIECES_PER_TEXT]) for i in range(0, len(words), PIECES_PER_TEXT)]
        found = []
        for ids in self._ids(self._words, texts):
            values = np.array(ids, "<u4")
            encoded, start = values.tobytes(), 0
            for end in (4 * np.flatnonzero(values == self._end_id)).tolist():
                found.append(encoded[start:end])
                start = end + 4
            found.append(encoded[start:])
        others = self._ids(self._usual, [piece for piece, is_plain in zip(pieces, plain) if not is_plain])
        from_words, from_others = iter(found), (np.array(ids, "<u4").tobytes() for ids in others)
        return [next(from_words if is_plain else from_others) for is_plain in plain]


class TextEncoder:
    """Encodes whole columns of texts; words are told apart and counted by Arrow, not one by one in Python."""

    def __init__(self, tokenizer_json: str, remembered: int):
        self._pieces = PlainWordEncoder(tokenizer_json)
        self._slow = PieceEncoder(self._pieces.encode)
        self._known: dict[str, bytes] = {}
        self._remembered = remembered

    def _ids_after_space(self, words: list[str]) -> list[bytes]:
        """The ids of each of the different ``words`` with a space before it."""
        found = list(map(self._known.get, words))
        new = [place for place, ids in enumerate(found) if ids is None]
        for place, ids in zip(new, self._pieces.encode([f" {words[place]}" for place in new])):
            found[place] = self._known[words[place]] = ids
        if len(self._known) > self._remembered:
            self._known = dict(zip(words, found))
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, none of them null."""
        loose = pc.match_substring_regex(texts, LOOSE_SPACE)
        plain = self._encode_plain(texts.filter(pc.invert(loose)))
        slow = self._slow.encode(texts.filter(loose).to_pylist())
        return [next(slow if is_loose else plain) for is_loose in loose.to_pylist()]

    def _encode_plain(self, texts: pa.Array) -> Iterator[bytes]:
        """Texts in which every space comes before something visible."""
        if not len(texts):
            return
        split = pc.split_pattern(texts, " ")
        offsets = split.offsets.to_numpy()
        words = split.flatten().dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64)
        # The first word of a text has no space before it.
        firsts = pc.take(words.dictionary, words.indices.take(pa.array(offsets[:-1] - offsets[0]))).dictionary_encode()
        codes[offsets[:-1] - offsets[0]] = len(words.dictionary) + firsts.indices.to_numpy()
        encoded = self._ids_after_space(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        encoded += self._pieces.encode(firsts.dictionary.to_numpy(zero_copy_only=False).tolist())

        joined = pa.array(encoded, pa.large_binary()).take(pa.array(codes))
        _, ends, ids = joined.buffers()
        last = np.frombuffer(ends, np.int64)[offsets[1:] - offsets[0]].tolist()
        for start, end in zip([0, *last], last):
            yield ids[start:end].to_pybytes()

"""Byte-level BPE encoding and decoding by replaying merges over a corpus of words.

A block of documents is reduced to its distinct words. All their bytes lie in
one long sequence, and an inverted index lists for every token pair that can
merge the positions where it stands. Merges are then applied in rank order:
each takes the positions of its pair, joins them left to right, and updates the
index only for the two neighbours it touched. Documents are put together from
the ids of their words.

Blocks are independent, so documents are never shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tillscope.llm.pieces import PieceEncoder, as_ids
from tillscope.llm.storage import free_name

# Where byte-level vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Bytes of text, or token ids, that a task works on at once.
RUN_SIZE = 2_000_000
# Words whose ids an encoder remembers: about 150 MB.
REMEMBERED_WORDS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes words by the merge ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._words = regex.compile(pattern)
        self._known: dict[str, bytes] = {}
        # No token: it stands between words and in place of bytes that a token took in.
        self._none = max(ranks.values()) + 1
        self._size = self._none + 1
        # Every pair of tokens that can merge, as one number, and what it merges to.
        self._pairs = {
            ranks[token[:i]] * self._size + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self._bytes = np.array([ranks[bytes([i])] for i in range(256)])
        # The same for pairs of single bytes; those that never merge have no token.
        pairs = (self._bytes[:, None] * self._size + self._bytes).ravel().tolist()
        self._byte_pairs = np.array([self._pairs.get(pair, self._none) for pair in pairs])

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Ids of every word, as little-endian 32-bit integers."""
        ranks = self._ranks
        whole = [ranks.get(word) for word in words]
        merged = iter(self._replay_parts([word for word, rank in zip(words, whole) if rank is None]))
        return [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def _index(self, text: np.ndarray, ends: np.ndarray) -> dict[int, list[int]]:
        """Where the pairs of neighbouring bytes stand, by the rank they merge at."""
        found = self._byte_pairs[text[:-1].astype(np.int64) * 256 + text[1:]]
        found[ends[ends < len(found)]] = found[ends[1:] - 1] = self._none
        order = np.argsort(found, kind="stable")
        order = order[: np.searchsorted(found[order], self._none)]
        ranks, starts = np.unique(found[order], return_index=True)
        return {rank: places.tolist() for rank, places in zip(ranks.tolist(), np.split(order, starts[1:]))}

    def _replay_parts(self, words: list[bytes]) -> list[bytes]:
        if not words:
            return []
        # One sequence for all words, with a gap before each and at the end.
        text = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        gaps = np.cumsum([0] + [len(word) + 1 for word in words])
        places = self._index(text, gaps)
        sequence = self._bytes[text]
        sequence[gaps] = none = self._none
        tokens = sequence.tolist()
        after = list(range(1, len(tokens) + 1))
        before = [-1, 0, *after[:-2]]
        merges, size = self._pairs.get, self._size

        waiting = list(places)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            here = places.pop(rank)
            here.sort()
            for count, left in enumerate(here):
                right = after[left]
                if tokens[left] == none or merges(tokens[left] * size + tokens[right]) != rank:
                    continue  # an earlier merge took one of the two
                tokens[left] = rank
                tokens[right] = none
                previous, following = before[left], after[right]
                after[left] = following
                before[following] = left
                lower = False
                for place, pair in (
                    (previous, tokens[previous] * size + rank),
                    (left, rank * size + tokens[following]),
                ):
                    made = merges(pair)
                    if made is None:
                        continue
                    if made in places:
                        places[made].append(place)
                    else:
                        places[made] = [place]
                        heapq.heappush(waiting, made)
                    lower = lower or made < rank
                if lower:
                    # A pair that ranks before this one appeared: it goes first.
                    if rank not in places:
                        heapq.heappush(waiting, rank)
                    places.setdefault(rank, []).extend(here[count + 1 :])
                    break
        merged = np.array(tokens)
        kept = merged != none
        ends = (4 * np.cumsum(kept)[gaps]).tolist()
        ids = merged[kept].astype("<u4").tobytes()
        return [ids[start:end] for start, end in zip(ends, ends[1:])]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece of text, as little-endian 32-bit integers."""
        # Most pieces are one plain word, which needs no pattern to be told.
        split = [
            [piece] if piece.isascii() and piece.removeprefix(" ").isalpha() else self._words.findall(piece)
            for piece in pieces
        ]
        used = set(chain.from_iterable(split))
        known = self._known
        new = list(used - known.keys())
        known.update(zip(new, self.replay([w.encode("utf-8", "surrogatepass") for w in new])))
        encoded = [b"".join([known[w] for w in found]) for found in split]
        if len(known) > REMEMBERED_WORDS:
            self._known = {word: known[word] for word in used}
        return encoded


# One encoder per worker process and vocabulary, so that later tasks know the words of earlier ones.
_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(ranks: dict[bytes, int]) -> PieceEncoder:
    key = hash(frozenset(ranks.items()))
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(MergeReplay(ranks).encode_pieces)
    return _ENCODERS[key]


def _runs(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs of about ``RUN_SIZE``, so that a batch of long texts needs little memory at once."""
    run_of_row = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // RUN_SIZE
    starts = np.flatnonzero(np.diff(run_of_row, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def _ranks_of(spark: SparkSession, tokenizer_dir: str | None):
    """The vocabulary file, read once here and sent to the executors (about a megabyte)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return spark.sparkContext.broadcast(read_ranks(path))


def encode(docs: DataFrame, tokenizer_dir: str | None = None, column: str = "ids") -> DataFrame:
    """``docs`` with its ``text`` replaced by the token ids of the whole text, in ``column``.

    A null or empty text has no ids. No special tokens are produced: their
    strings in a text are ordinary text.
    """
    ranks = _ranks_of(docs.sparkSession, tokenizer_dir)
    column = free_name(docs, column)
    at = docs.columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in chain.from_iterable(_runs(b, pc.binary_length(b.column(at))) for b in batches):
            texts = [t or "" for t in batch.column(at).to_pylist()]
            encoded = list(encoder.encode(texts))
            ends = np.cumsum([0] + [len(e) // 4 for e in encoded], dtype=np.int64)
            values = pa.array(as_ids(b"".join(encoded)).astype(np.int32))
            ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            names = [n for i, n in enumerate(batch.schema.names) if i != at]
            yield pa.RecordBatch.from_arrays([*columns, ids], [*names, column])

    kept = [f for f in docs.schema.fields if f.name != "text"]
    return docs.mapInArrow(add, StructType([*kept, StructField(column, ArrayType(IntegerType()))]))


def _joined(tokens: pa.Array, ids: pa.Array, ends: np.ndarray) -> pa.Array:
    """The tokens of ``ids`` one after another, cut into texts where ``ends`` says.

    Arrow lays the tokens out without gaps, so a text is a stretch of their bytes.
    """
    found = tokens.take(ids)
    if found.null_count:
        raise KeyError("an id has no token in this vocabulary")
    starts = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1) if len(found) else np.zeros(1, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(starts[ends]), found.buffers()[2]])


def decode(encoded: DataFrame, tokenizer_dir: str | None = None, column: str = "ids") -> DataFrame:
    """``encoded`` with the bytes its ids stand for in a new column ``decoded``."""
    ranks = _ranks_of(encoded.sparkSession, tokenizer_dir)
    name = free_name(encoded, "decoded")
    at = encoded.columns.index(column)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank = {rank: token for token, rank in ranks.value.items()}
        tokens = pa.array([by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary())
        for batch in chain.from_iterable(_runs(b, pc.list_value_length(b.column(at))) for b in batches):
            ids = batch.column(at)
            ends = ids.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, _joined(tokens, ids.values[ends[0] : ends[-1]], ends - ends[0])], [*batch.schema.names, name]
            )

    return encoded.mapInArrow(add, StructType([*encoded.schema.fields, StructField(name, BinaryType())]))

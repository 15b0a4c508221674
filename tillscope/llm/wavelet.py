"""Token-id files as wavelet matrices.

A shard of token ids is kept as one bit-plane per id bit, from the highest bit
down; after each plane the ids are rearranged, those with a 0 first. With a
small table of bit counts per plane, the file answers without being unpacked:
which token stands at a position, how often a token occurs before a position,
and where its k-th occurrence is.

Shards are written by Spark as Parquet, one row per shard, so they live on any
file system Spark can write and appear only when their task has finished.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.batches import runs_of_rows
from tillscope.llm.pieces import as_ids
from tillscope.llm.plain_words import TextEncoder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
SHARD_TOKENS = 1 << 21
# Text encoded at once.
RUN_BYTES = 12_000_000
# Pieces of text whose ids a task remembers: about 150 MB.
REMEMBERED_PIECES = 1_000_000
# Bits between two entries of a plane's table of counts: a whole number of 64-bit words.
COUNT_BITS = 512

SHARD_SCHEMA = (
    "part int, shard int, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<int>, "
    "planes array<binary>, counts array<binary>"
)


class WaveletMatrix:
    """Token ids as bit-planes with rank and select."""

    def __init__(self, size: int, planes: list[bytes], counts: list[bytes]):
        self.size, self.planes = size, planes
        self._counts = [np.frombuffer(c, "<u4") for c in counts]
        self._zeros = [size - int(c[-1]) for c in self._counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, counts = [], []
        levels = max(int(ids.max(initial=0)).bit_length(), 1)
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        for level in reversed(range(levels)):
            bits = (ids & ids.dtype.type(1 << level)).astype(bool)
            plane = np.packbits(bits, bitorder="little")
            planes.append(plane.tobytes())
            blocks = np.zeros((-(-len(bits) // COUNT_BITS), COUNT_BITS // 8), np.uint8)
            blocks.reshape(-1)[: len(plane)] = plane
            ones = np.cumsum(np.bitwise_count(blocks.view(np.uint64)).sum(axis=1))
            counts.append(np.concatenate([[0], ones]).astype("<u4").tobytes())
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(len(ids), planes, counts)

    @property
    def counts(self) -> list[bytes]:
        return [c.tobytes() for c in self._counts]

    def _bit(self, level: int, position: int) -> int:
        return self.planes[level][position >> 3] >> (position & 7) & 1

    def _ones(self, level: int, position: int) -> int:
        """Ones of a plane before ``position``."""
        block = position // COUNT_BITS
        start = block * COUNT_BITS // 8
        rest = int.from_bytes(self.planes[level][start : (position + 7) // 8], "little")
        return int(self._counts[level][block]) + (rest & ((1 << (position - 8 * start)) - 1)).bit_count()

    def _step(self, level: int, position: int, bit: int) -> int:
        ones = self._ones(level, position)
        return self._zeros[level] + ones if bit else position - ones

    def access(self, position: int) -> int:
        """The id at ``position``."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        token = 0
        for level in range(len(self.planes)):
            bit = self._bit(level, position)
            token = token << 1 | bit
            position = self._step(level, position, bit)
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        low, high = 0, end
        for level in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - level) & 1
            low, high = self._step(level, low, bit), self._step(level, high, bit)
        return low, high

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before ``end`` (in the whole shard by default)."""
        low, high = self._range(token, self.size if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``token``."""
        low, high = self._range(token, self.size)
        if not 0 <= k < high - low:
            raise IndexError(k)
        position = low + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            nth = position - self._zeros[level] if bit else position
            position = self._find(level, bit, nth)
        return position

    def _find(self, level: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) ``bit`` of a plane."""
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            ones = self._ones(level, middle)
            if (ones if bit else middle - ones) <= nth:
                low = middle
            else:
                high = middle
        return low

    def ids(self) -> np.ndarray:
        """All ids in order: the rearrangements undone from the last plane up."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in reversed(list(enumerate(self.planes))):
            bits = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.size, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~bits)] = ids[: self._zeros[level]]
            above[np.flatnonzero(bits)] = ids[self._zeros[level] :] | ids.dtype.type(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids.astype(np.uint32)


_ENCODERS: dict[int, TextEncoder] = {}


def _encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per worker process, so that later tasks know the pieces of earlier ones."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[key] = TextEncoder(tokenizer_json, REMEMBERED_PIECES)
    return _ENCODERS[key]


def write_shards(docs: DataFrame, path: str, tokenizer_dir: str | None = None, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text) and write wavelet shards in ascending doc_id order to ``path``.

    Each document's ids end with ``END_OF_DOCUMENT``; a null or empty text is
    that id alone. Documents are not cut: a shard closes with the document that
    takes it to ``shard_tokens``. Null doc_ids come first.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_json.value), TaskContext.get().partitionId()
        shard, doc_ids, encoded, size = 0, [], [], 0

        def close() -> pa.RecordBatch:
            ids = as_ids(b"".join(encoded))
            matrix = WaveletMatrix.build(ids)
            row = {
                "part": part, "shard": shard, "n_tokens": len(ids), "doc_ids": doc_ids,
                "doc_tokens": [len(e) // 4 for e in encoded], "planes": matrix.planes, "counts": matrix.counts,
            }
            return pa.RecordBatch.from_pylist([row], schema=ARROW_SCHEMA)

        for batch in runs_of_rows(batches, 1, RUN_BYTES):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).fill_null(""))):
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= shard_tokens:
                    yield close()
                    shard, doc_ids, encoded, size = shard + 1, [], [], 0
        if encoded:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


ARROW_SCHEMA = pa.schema(
    [
        ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int32())), ("planes", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary())),
    ]
)


def read_documents(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the ids unpacked from the shards.

    ``start`` counts the ids of all documents before this one over all shards.
    """
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per written partition, whatever the corpus holds.
    offsets = parts.select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("part_start")
    )
    within = shards.groupBy("part", "shard").agg(F.sum("n_tokens").alias("size")).select(
        "part", "shard",
        (F.sum("size").over(Window.partitionBy("part").orderBy("shard")) - F.col("size")).alias("shard_start"),
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_tokens"], row["planes"], row["counts"]).ids().astype("<u4")
                ends = np.cumsum([0] + row["doc_tokens"])
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": np.full(len(ends) - 1, row["part"], np.int32),
                        "shard": np.full(len(ends) - 1, row["shard"], np.int32),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "local": ends[:-1],
                        "n_tokens": np.diff(ends),
                        "ids_crc32": np.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], np.int64),
                    }
                )

    rows = shards.select("part", "shard", "n_tokens", "doc_ids", "doc_tokens", "planes", "counts").mapInArrow(
        unpack, "part int, shard int, doc_id bigint, local bigint, n_tokens bigint, ids_crc32 bigint"
    )
    placed = rows.join(within, ["part", "shard"]).join(F.broadcast(offsets), "part")
    start = F.col("part_start") + F.col("shard_start") + F.col("local")
    return placed.select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")

"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints
that differ in few bits belong together. Equal fingerprints collapse first, so
a mass of exact copies costs one row. For every distinct fingerprint a table
holds its Hamming distance to fixed reference fingerprints (pivots): by the
triangle inequality two fingerprints within two bits of each other differ
by at most two in every column, so a pair with a larger difference is
discarded without looking at it further, and the rest are verified bit by bit.

Pairs are only formed between fingerprints that agree on two of four 16-bit
quarters, which every pair within two bits does. Where more than ``crowd``
distinct fingerprints agree that way (thousands of near copies of one text),
pairs would grow with the square of the group; there each fingerprint is
listed under itself and every value one bit away instead. Two fingerprints
within two bits always meet under one such value, and no value has more than
65 of them, so no link is lost and no group is large.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillscope.llm.components import connected_components
from tillscope.llm.storage import Scratch, free_name

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
PIVOTS = 16
CROWD = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text
    shorter than a shingle counts as one shingle. A bit is set when more than
    half of all shingle hashes (repeats included) have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(words), SEED)).astype(np.int64))
    digest = xxhash.xxh64_intdigest
    shifted = [words[k:] for k in range(shingle_words)]
    hashes = np.fromiter(
        (digest(b" ".join(s), SEED) for s in zip(*shifted)), np.uint64, len(words) - shingle_words + 1
    )
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprint(docs: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` in a new long column ``name``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            prints = pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, name])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(name, LongType())]))


def _pivots() -> list[int]:
    """Reference fingerprints: hashes of 0, 1, 2, ..."""
    return [
        int(np.uint64(xxhash.xxh64_intdigest(str(i).encode(), SEED)).astype(np.int64)) for i in range(PIVOTS)
    ]


def _shared_quarters() -> Column:
    """One key for each choice of two 16-bit quarters, with their values."""
    keys = []
    for which, (i, j) in enumerate(combinations(range(4), 2)):
        first = F.shiftrightunsigned("print", 16 * i).bitwiseAND(F.lit(0xFFFF))
        second = F.shiftrightunsigned("print", 16 * j).bitwiseAND(F.lit(0xFFFF))
        keys.append(F.lit(which << 32) + F.shiftleft(first, 16) + second)
    return F.array(*keys)


def _differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def fingerprint_links(prints: DataFrame, scratch: Scratch, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``prints.print`` at most two bits apart."""
    table = prints.select(
        "print", F.array(*[_differing_bits(F.col("print"), F.lit(p)) for p in _pivots()]).alias("distances")
    )
    listed = table.select("print", "distances", F.explode(_shared_quarters()).alias("key"))
    sizes = listed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    met = scratch.store(listed.join(sizes, "key"))

    few = met.where(F.col("size") <= crowd)
    left = few.select("key", F.col("print").alias("a"), F.col("distances").alias("from_a"))
    right = few.select("key", F.col("print").alias("b"), F.col("distances").alias("from_b"))
    near_all_pivots = reduce(
        Column.__and__,
        [F.abs(F.col("from_a")[i] - F.col("from_b")[i]) <= MAX_BITS for i in range(PIVOTS)],
    )
    pairs = left.join(
        right,
        (left["key"] == right["key"])
        & (F.col("a") < F.col("b"))
        & near_all_pivots
        & (_differing_bits(F.col("a"), F.col("b")) <= MAX_BITS),
    ).select("a", "b")

    crowded = met.where(F.col("size") > crowd).select("print").distinct()
    around = [F.col("print")] + [F.col("print").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)]
    meeting = (
        crowded.select("print", F.explode(F.array(*around)).alias("between"))
        .groupBy("between")
        .agg(F.collect_set("print").alias("members"))
        .where(F.size("members") > 1)
        .select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
    )
    return pairs.unionByName(meeting.where(F.col("a") != F.col("b")))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def near_duplicate_groups(docs: DataFrame, scratch: Scratch, print_column: str = "fingerprint") -> DataFrame:
    """One row per distinct fingerprint of ``docs``: (print, component, component_id).

    ``docs`` has ``doc_id`` and the fingerprint column. ``component`` is the
    smallest fingerprint reachable over links, ``component_id`` the smallest
    doc_id of its documents (null only if none has an id).
    """
    prints = scratch.store(
        docs.groupBy(F.col(print_column).alias("print")).agg(F.min("doc_id").alias("first_id"))
    )
    groups = connected_components(fingerprint_links(prints, scratch), scratch)
    placed = prints.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return placed.join(smallest, "component").select("print", "component", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without near duplicates: the document with the smallest id of each group stays.

    All columns are kept as they are. Texts without words form one group. Rows
    that repeat the id and the fingerprint of the document that stays are
    copies of it and go. A null id counts as larger than any other.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    name = free_name(docs, "fingerprint")
    marked = scratch.store(with_fingerprint(docs, name, shingle_words))
    groups = near_duplicate_groups(marked.select("doc_id", name), scratch, name)
    ids = marked.select(F.col(name).alias("print"), F.col("doc_id").alias("id")).distinct()
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "print")
    winners = ids.join(groups, "print").groupBy("component").agg(F.min(order).alias("w"))
    winners = winners.select("w.id", F.col("w.print").alias("print"))
    same = marked["doc_id"].eqNullSafe(winners["id"]) & (marked[name] == winners["print"])
    return marked.join(winners, same, "left_semi").dropDuplicates(["doc_id", name]).select(docs.columns)

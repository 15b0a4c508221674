"""Which opening turns conversations share: the prefix tree of a set of conversations.

Every distinct sequence of first turns is a node. Its members are the
conversations that start with it, so a node with many members is a context
that needs to be computed once only.

Conversations are sorted by their turns, each turn as a 16-byte digest, so the
members of a node stand next to each other. The number of first turns that
neighbours share (their LCP) then tells the whole tree: a node of depth d
reaches as far as the LCPs stay at d or more. A sparse table holds the
smallest LCP of every stretch whose length is a power of two, and each
candidate prefix searches its left or right end in it by halving steps,
independently of all others. Sums over a subtree are differences of running
sums over its members.

The sorted conversations are cut into ranges, and each task builds the part of
the tree in its range. Only nodes at the edge of a range can go on in the next
one: the first turns of its first and last conversation. Their parts are added
up afterwards, so turns that a third of all conversations share are no burden
for one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.storage import Scratch

DIGEST_BYTES = 16
# Turns in a range, on average: what one task holds in memory.
TURNS_PER_RANGE = 500_000
# Conversation ids in one row, where the ids of a node are spread over rows.
IDS_PER_PIECE = 500
NO_ENDS = hashlib.sha256().hexdigest()
COUNTS = ("n_convs", "n_children", "n_leaves", "repeated_words")

# What a task finds in its range, told apart by ``kind``; columns of other kinds are null.
# "node": a node inside the range, or the part there of a node at its edge, which alone has a digest.
# "edge": the first and last conversation. "ids": conversations that end in a node at the edge.
PARTS = pa.schema(
    [
        ("kind", pa.string()),
        ("place", pa.int32()),
        ("digest", pa.binary()),
        ("parent_digest", pa.binary()),
        ("parent_member", pa.int64()),
        ("depth", pa.int64()),
        ("first_member", pa.int64()),
        *[(name, pa.int64()) for name in COUNTS],
        ("words_above", pa.int64()),
        ("at_start", pa.bool_()),
        ("ends_sha256", pa.string()),
        ("first_key", pa.binary()),
        ("last_key", pa.binary()),
        ("words", pa.list_(pa.int64())),
        ("piece", pa.int64()),
        ("ids", pa.string()),
    ]
)
PARTS_DDL = """kind string, place int, digest binary, parent_digest binary, parent_member long, depth long,
    first_member long, n_convs long, n_children long, n_leaves long, repeated_words long, words_above long,
    at_start boolean, ends_sha256 string, first_key binary, last_key binary, words array<long>, piece long, ids string"""


def gather_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row per turn (conv_id, turn, role, text).

    Turns are ordered by turn (null first), then role and text. Null roles and
    texts are empty. Repeated rows are repeated turns.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _keys(conversations: DataFrame) -> DataFrame:
    """(conv_id, key, words): the digests of all turns in one binary value, and the words of each turn."""

    def digest(turn):
        # The length of the role tells where it ends.
        return F.md5(F.concat(F.length(turn["role"]).cast("string"), F.lit(" "), turn["role"], turn["text"]).cast("binary"))

    def n_words(turn):
        spaced = F.translate(turn["text"], "\t\n\x0b\x0c\r", " " * 5)
        return F.size(F.array_remove(F.split(spaced, " "), "")).cast("bigint")

    return conversations.where("conv_id is not null").select(
        "conv_id",
        F.unhex(F.array_join(F.transform("turns", digest), "")).alias("key"),
        F.transform("turns", n_words).alias("words"),
    )


class SparseTable:
    """Smallest value of any stretch of ``values``, from the smallest of stretches of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.levels = [values]
        while 2 ** len(self.levels) <= self.size:
            below, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def smallest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The smallest value from each ``start`` up to, not including, its ``end``."""
        level = np.frexp(end - start)[1] - 1
        result = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level):
            of_level = level == k
            values = self.levels[k]
            result[of_level] = np.minimum(values[start[of_level]], values[end[of_level] - 2**k])
        return result

    def right_end(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first place from each ``start`` on with a value below ``least``, or the size."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            fits = at + 2**k <= self.size
            fits[fits] = self.levels[k][at[fits]] >= least[fits]
            at[fits] += 2**k
        return at

    def left_end(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last place from each ``start`` back with a value below ``least``; there must be one."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            first = at - 2**k + 1
            fits = first >= 0
            fits[fits] = self.levels[k][first[fits]] >= least[fits]
            at[fits] -= 2**k
        return at


def _shared_turns(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each conversation, how many first turns it shares with the one before; -1 for the first."""
    common = np.minimum(lengths[:-1], lengths[1:])
    pair = np.repeat(np.arange(len(common)), common)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(common) - common, common)
    differ = (turns[starts[pair] + turn] != turns[starts[pair + 1] + turn]).any(axis=1)
    shared = common.copy()
    np.minimum.at(shared, pair[differ], turn[differ])
    return np.concatenate([[-1], shared])


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _tree_of_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part of the tree in one range of sorted conversations (conv_id, key, words)."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    place = TaskContext.get().partitionId()
    members = table["conv_id"].to_numpy()
    keys = table["key"].to_pylist()
    lengths = np.array([len(k) // DIGEST_BYTES for k in keys], np.int64)
    starts = np.cumsum(lengths) - lengths
    turns = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    word_sums = np.concatenate([[0], np.cumsum(np.concatenate(table["words"].to_numpy()).astype(np.int64))])
    shared = _shared_turns(turns, starts, lengths)
    size = len(members)

    def words_of_first(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return word_sums[starts[row] + depth] - word_sums[starts[row]]

    # A node appears with the first conversation that has it.
    new = lengths - shared
    first_node = np.cumsum(new) - new
    row = np.repeat(np.arange(size), new)
    depth = np.arange(len(row)) - first_node[row] + shared[row] + 1
    lcp = SparseTable(shared)
    end = lcp.right_end(row + 1, depth)

    # The parent of a conversation's first new node is the prefix it shares with the one before.
    parent = np.arange(-1, len(row) - 1)
    branching = np.flatnonzero(new[1:] > 0) + 1
    origin = lcp.left_end(branching, shared[branching])
    parent[first_node[branching]] = first_node[origin] + shared[branching] - shared[origin] - 1

    everyone = np.arange(1, size)
    repeated = np.concatenate([[0], np.cumsum(words_of_first(everyone, shared[1:]))])
    leaves = np.concatenate([[0], np.cumsum(shared[1:] < lengths[:-1])])
    counts = {
        "n_convs": end - row,
        "n_children": np.bincount(parent[1:], minlength=len(row)),
        "n_leaves": 1 + leaves[end - 1] - leaves[row],
        "repeated_words": repeated[end - 1] - repeated[row],
    }
    first_member = SparseTable(members).smallest(row, end)
    at_edge = (row == 0) | (end == size)
    digests = np.full(len(row), None)
    for node in np.flatnonzero(at_edge).tolist():
        digests[node] = hashlib.md5(keys[row[node]][: DIGEST_BYTES * depth[node]]).digest()

    # The conversations that end in a node are the first of its members, in ascending order.
    ends = np.full(len(row), NO_ENDS, object)
    ids: list[tuple] = []
    rows_with_new = np.flatnonzero(new)
    for here, after in zip(rows_with_new.tolist(), [*rows_with_new[1:].tolist(), size]):
        node = int(first_node[here] + new[here] - 1)
        if not at_edge[node]:
            ends[node] = hashlib.sha256(_joined(members[here:after]).encode()).hexdigest()
            continue
        for piece in range(here, after, IDS_PER_PIECE):
            ids.append((digests[node], piece, _joined(members[piece : min(piece + IDS_PER_PIECE, after)])))

    parent_digest = np.where(parent < 0, None, digests[parent])
    yield _part(
        "node", len(row), place=np.full(len(row), place), digest=digests, parent_digest=parent_digest,
        parent_member=pa.array(first_member[parent], mask=(parent < 0) | at_edge[parent]), depth=depth,
        first_member=first_member, words_above=words_of_first(row, np.maximum(depth - 1, 0)), at_start=row == 0,
        ends_sha256=ends, **counts,
    )
    yield _part("edge", 1, place=[place], first_key=keys[:1], last_key=keys[-1:], words=table["words"][:1].to_pylist())
    for first in range(0, len(ids), 1000):
        digest, piece, text = zip(*ids[first : first + 1000])
        yield _part("ids", len(piece), place=[place] * len(piece), digest=digest, piece=piece, ids=text)


def _part(kind: str, size: int, **columns) -> pa.RecordBatch:
    arrays = []
    for field in PARTS:
        values = [kind] * size if field.name == "kind" else columns.get(field.name)
        arrays.append(pa.nulls(size, field.type) if values is None else pa.array(values, field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=PARTS)


def _seams(parts: DataFrame) -> DataFrame:
    """(place, seam, seam_words, seam_leaf): how each range continues the one before. One row per range."""
    before = F.lag("last_key").over(Window.orderBy("place"))
    edges = parts.where("kind = 'edge'").select("place", "first_key", "words", before.alias("before")).where("before is not null")
    common = F.least(F.length("first_key"), F.length("before")) / DIGEST_BYTES

    def differs(turn):
        here, there = (F.substring(F.col(c), turn * DIGEST_BYTES + 1, F.lit(DIGEST_BYTES)) for c in ("first_key", "before"))
        return here != there

    numbers = F.when(common > 0, F.sequence(F.lit(0), common.cast("int") - 1)).otherwise(F.array().cast("array<int>"))
    seam = F.coalesce(F.array_min(F.filter(numbers, differs)), common.cast("int"))
    return edges.withColumn("seam", seam).select(
        "place",
        "seam",
        F.aggregate(F.slice("words", 1, F.col("seam")), F.lit(0).cast("bigint"), lambda a, b: a + b).alias("seam_words"),
        (F.col("seam") * DIGEST_BYTES < F.length("before")).cast("int").alias("seam_leaf"),
    )


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per digest over its rows, which come one after another."""
    current, state = None, None
    for batch in batches:
        found = []
        for digest, ids in zip(batch.column("digest").to_pylist(), batch.column("ids").to_pylist()):
            if digest != current:
                if current is not None:
                    found.append((current, state.hexdigest()))
                current, state = digest, hashlib.sha256()
                state.update(ids.encode())
            else:
                state.update(b"," + ids.encode())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["digest", "edge_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], ["digest", "edge_sha256"])


def _edge_nodes(parts: DataFrame) -> DataFrame:
    """The nodes at the edges of ranges, put together from their parts."""
    # One row per range.
    placed = parts.where("kind = 'node' and digest is not null").join(F.broadcast(_seams(parts)), "place", "left")
    continues = F.col("at_start") & F.coalesce(F.col("seam") >= F.col("depth"), F.lit(False))

    def if_continued(value):
        return F.when(continues, value).otherwise(0)

    nodes = placed.groupBy("digest", "depth").agg(
        F.first("parent_digest").alias("parent_digest"),
        F.min("first_member").alias("first_member"),
        F.sum("n_convs").alias("n_convs"),
        # A child that goes on from the range before was counted there.
        F.sum(F.col("n_children") - if_continued((F.col("seam") > F.col("depth")).cast("int"))).alias("n_children"),
        (1 + F.sum(F.col("n_leaves") - 1 + if_continued(F.col("seam_leaf")))).alias("n_leaves"),
        F.sum(F.col("repeated_words") + if_continued(F.col("seam_words"))).alias("repeated_words"),
        F.first("words_above").alias("words_above"),
    )
    pieces = parts.where("kind = 'ids'").select("digest", "place", "piece", "ids")
    pieces = pieces.repartition("digest").sortWithinPartitions("digest", "place", "piece").select("digest", "ids")
    ends = pieces.mapInArrow(_hash_in_order, "digest binary, edge_sha256 string")
    return nodes.join(ends, "digest", "left").withColumn("ends_sha256", F.coalesce("edge_sha256", F.lit(NO_ENDS)))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns in ``conversations`` (conv_id, turns).

    ``turns`` is an array of (role, text) in order, as ``gather_turns`` makes
    it; conversations without turns belong to the root alone. Columns:
    first_member (the smallest conv_id that starts with the sequence; its
    first ``depth`` turns are the sequence), depth, parent_member, n_convs,
    n_children, n_leaves (nodes without children in the subtree), saved_words
    (words of all nodes of the subtree, each times its members beyond the
    first) and ends_sha256 (digest of the comma-joined, ascending conv_ids
    that end there). Conversations without a conv_id are left out; an empty
    table has no nodes. Runs jobs when called.
    """
    spark = conversations.sparkSession
    scratch = Scratch(spark, "prefix-tree")
    keys = scratch.store(_keys(conversations))
    turns = keys.select(F.sum(F.size("words") + 1)).first()[0] or 0
    ranges = max(spark.sparkContext.defaultParallelism, turns // TURNS_PER_RANGE + 1)
    ordered = keys.repartitionByRange(ranges, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    parts = scratch.store(ordered.mapInArrow(_tree_of_range, PARTS_DDL))
    at_edge = scratch.store(_edge_nodes(parts))
    columns = ["first_member", "depth", "parent_digest", "parent_member", "n_convs", "n_children", "n_leaves"]
    columns += ["repeated_words", "words_above", "ends_sha256"]
    inside = parts.where("kind = 'node' and digest is null").select(columns)
    nodes = inside.unionByName(at_edge.withColumn("parent_member", F.lit(None).cast("bigint")).select(columns))
    # At most the turns of two conversations per range.
    parents = F.broadcast(at_edge.select(F.col("digest").alias("parent_digest"), F.col("first_member").alias("edge_member")))
    return nodes.join(parents, "parent_digest", "left").select(
        "first_member",
        "depth",
        F.coalesce("parent_member", "edge_member").alias("parent_member"),
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("repeated_words") - (F.col("n_convs") - 1) * F.col("words_above")).alias("saved_words"),
        "ends_sha256",
    )

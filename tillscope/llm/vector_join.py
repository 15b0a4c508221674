"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are scaled to length one, where a cosine threshold is a distance
epsilon. They are sorted by the cells of an epsilon grid on their leading
principal directions, and the sorted sequence is cut into blocks. Starting from
long intervals of the sequence, pairs of intervals are split into pairs of
shorter ones, and a pair whose bounding boxes lie further apart than epsilon is
skipped with everything in it. Only the remaining pairs of blocks are compared,
as matrix products in double precision.

Equal vectors collapse before the join. A block pair reports how many links
each vector has and one representative per locally connected group, never its
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.skew import attach_key_values
from tillscope.llm.components import connected_components
from tillscope.llm.storage import Scratch

THRESHOLD = 0.93
DIRECTIONS = 6
BLOCK_BITS = 9  # 512 vectors in a block
SPLIT_BITS = 5  # an interval is split into 32
# Projections are rounded; boxes this much further apart than epsilon are still compared.
SLACK = 1e-6
# Vectors and groups with this many rows at least are joined where the rows are, in a table of so many at most.
MIN_HOT_ROWS = 100
MAX_HOT_VECTORS = 1000


def comparable_vectors(vectors: DataFrame) -> DataFrame:
    """One row per distinct vector that can link: (label, embedding, copies, first_id)."""
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    known = F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists(numbers, lambda x: x != 0)
    return vectors.where(known).groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )


def _projected(distinct: DataFrame, scratch: Scratch) -> DataFrame:
    """``distinct`` with ``at``: each unit vector along the leading principal directions of all of them.

    Shorter vectors are filled up with zeros for this; they are never compared
    with longer ones.
    """
    width, rows = distinct.agg(F.max(F.size("embedding")), F.count("*")).first()
    if rows < 2:
        return distinct.withColumn("at", F.array_repeat(F.lit(0.0), 1))
    exact = F.transform("embedding", lambda x: x.cast("double"))
    filled = F.concat(exact, F.array_repeat(F.lit(0.0), width - F.size("embedding")))
    # Scaling by the largest component first keeps squares of tiny and huge numbers in range.
    by_largest = Normalizer(p=float("inf"), inputCol="filled", outputCol="scaled")
    by_length = Normalizer(p=2.0, inputCol="scaled", outputCol="unit")
    scaled = by_length.transform(by_largest.transform(distinct.withColumn("filled", array_to_vector(filled))))
    ready = scratch.store(scaled.drop("filled", "scaled"))
    model = PCA(k=min(DIRECTIONS, width), inputCol="unit", outputCol="leading").fit(ready)
    return model.transform(ready).withColumn("at", vector_to_array("leading")).drop("unit", "leading")


def _sequence(distinct: DataFrame, epsilon: float, scratch: Scratch) -> DataFrame:
    """The vectors in epsilon grid order, each with its ``place`` and its ``block``."""
    projected = _projected(distinct, scratch).withColumn("width", F.size("embedding"))
    cells = F.transform("at", lambda x: F.floor(x / epsilon))
    ordered = (
        projected.withColumn("cells", cells)
        .repartitionByRange("label", "width", "cells", "embedding")
        .sortWithinPartitions("label", "width", "cells", "embedding")
    )
    placed = scratch.store(ordered.drop("cells").withColumn("place", F.monotonically_increasing_id()))
    # Places count from a new start in every partition; blocks are numbered without gaps.
    part = F.shiftright("place", 33)
    within = F.shiftright(F.col("place").bitwiseAND(F.lit((1 << 33) - 1)), BLOCK_BITS)
    sizes = placed.groupBy(part.alias("part")).agg((F.max(within) + 1).alias("blocks"))
    starts = sizes.select("part", (F.sum("blocks").over(Window.orderBy("part")) - F.col("blocks")).alias("start"))
    # One row per partition of the sorted table.
    numbered = placed.withColumn("part", part).join(F.broadcast(starts), "part")
    return numbered.withColumn("block", F.col("start") + within).drop("part", "start")


def _near(a: str, b: str, directions: int, epsilon: float) -> Column:
    """Whether two boxes can hold vectors within ``epsilon``."""
    gaps = []
    for i in range(directions):
        apart = F.greatest(
            F.col(f"{a}_low")[i] - F.col(f"{b}_high")[i], F.col(f"{b}_low")[i] - F.col(f"{a}_high")[i], F.lit(0.0)
        )
        gaps.append(apart * apart)
    return reduce(Column.__add__, gaps) <= (epsilon + SLACK) ** 2


def _block_pairs(boxes: DataFrame, directions: int, epsilon: float, scratch: Scratch) -> DataFrame:
    """Pairs (label, width, a, b) of blocks, a <= b, that boxes do not rule out."""
    group = ["label", "width"]
    last = boxes.agg(F.max("block")).scalar()
    top = boxes.select(last.alias("last")).first()
    depth = 0 if top is None else max(0, -(-int(top["last"]).bit_length() // SPLIT_BITS) - 1)

    def intervals(level: int, side: str) -> DataFrame:
        shift = level * SPLIT_BITS
        edges = [F.min(F.col("low")[i]) for i in range(directions)], [F.max(F.col("high")[i]) for i in range(directions)]
        return boxes.groupBy(*group, F.shiftright("block", shift).alias(side)).agg(
            F.array(*edges[0]).alias(f"{side}_low"), F.array(*edges[1]).alias(f"{side}_high")
        )

    pairs = None
    for level in range(depth, -1, -1):
        left, right = intervals(level, "a"), intervals(level, "b")
        if pairs is None:
            met = left.join(right, group)
        else:
            left = left.withColumn("above_a", F.shiftright("a", SPLIT_BITS))
            right = right.withColumn("above_b", F.shiftright("b", SPLIT_BITS))
            met = pairs.join(left, [*group, "above_a"]).join(right, [*group, "above_b"])
        near = met.where((F.col("a") <= F.col("b")) & _near("a", "b", directions, epsilon)).select(*group, "a", "b")
        pairs = scratch.store(near).withColumnsRenamed({"a": "above_a", "b": "above_b"})
    return pairs.withColumnsRenamed({"above_a": "a", "above_b": "b"})


def _unit_rows(members: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, copies and unit vectors of one block."""
    vectors = members.field("embedding")
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(members), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return members.field("place").to_numpy(), members.field("copies").to_numpy(), rows


def _compare(threshold: float):
    """Links within and between two blocks: (place, links, root) for every vector with a link."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                same = batch.column("a")[i].as_py() == batch.column("b")[i].as_py()
                places_a, copies_a, rows_a = _unit_rows(batch.column("members_a")[i].values)
                places_b, copies_b, rows_b = _unit_rows(batch.column("members_b")[i].values)
                linked = rows_a @ rows_b.T >= threshold
                if same:
                    np.fill_diagonal(linked, False)
                links_a, links_b = linked @ copies_b, linked.T @ copies_a
                far = np.iinfo(np.int64).max
                root_a, root_b = places_a.copy(), places_b.copy()
                while True:
                    new_a = np.minimum(root_a, np.where(linked, root_b, far).min(axis=1))
                    new_b = np.minimum(root_b, np.where(linked, new_a[:, None], far).min(axis=0))
                    if same:
                        new_a = new_b = np.minimum(new_a, new_b)
                    if (new_a == root_a).all() and (new_b == root_b).all():
                        break
                    root_a, root_b = new_a, new_b
                sides = [(places_a, links_a, root_a)] + ([] if same else [(places_b, links_b, root_b)])
                places, links, roots = (np.concatenate(x) for x in zip(*sides))
                found = links > 0
                yield pa.RecordBatch.from_pydict({"place": places[found], "links": links[found], "root": roots[found]})

    return compare


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label and length link at a cosine of ``threshold`` or more.
    Null labels and vectors that are null, empty, zero or hold a null or
    non-finite component link with nothing. ``component_id`` is the smallest
    vec_id reachable; ``kept`` marks the vector that has it.
    """
    scratch = Scratch(vectors.sparkSession, "similar-vectors")
    vectors = vectors.select("vec_id", "embedding", "label")
    epsilon = float(np.sqrt(2 - 2 * threshold))
    sequence = _sequence(scratch.store(comparable_vectors(vectors)), epsilon, scratch)
    members = F.collect_list(F.struct("place", "copies", "embedding"))  # at most a block
    first = sequence.select(F.size("at").alias("n")).first()
    directions = first["n"] if first else 1
    blocks = scratch.store(
        sequence.groupBy("label", "width", "block").agg(
            members.alias("members"),
            F.array(*[F.min(F.col("at")[i]) for i in range(directions)]).alias("low"),
            F.array(*[F.max(F.col("at")[i]) for i in range(directions)]).alias("high"),
        )
    )
    pairs = _block_pairs(blocks.select("label", "width", "block", "low", "high"), directions, epsilon, scratch)
    side = {x: blocks.select("label", "width", F.col("block").alias(x), F.col("members").alias(f"members_{x}")) for x in "ab"}
    compared = pairs.join(side["a"], ["label", "width", "a"]).join(side["b"], ["label", "width", "b"])
    found = scratch.store(
        compared.select("a", "b", "members_a", "members_b").mapInArrow(_compare(threshold), "place long, links long, root long")
    )
    groups = connected_components(found.select(F.col("place").alias("a"), F.col("root").alias("b")), scratch)
    links = found.groupBy("place").agg(F.sum("links").alias("links"))
    known = sequence.select("label", "embedding", "place", "copies", "first_id").join(links, "place", "left")
    known = known.join(groups.withColumnRenamed("node", "place"), "place", "left").withColumn(
        "component", F.coalesce("component", "place")
    )
    known = scratch.store(known)
    smallest = known.groupBy("component").agg(F.min("first_id").alias("smallest"), F.count("*").alias("size"))
    known = attach_key_values(known, smallest, ["component"], "size", ["smallest"], min_hot_rows=MIN_HOT_ROWS).select(
        "label", "embedding", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "smallest"
    )
    component = F.coalesce("smallest", "vec_id")
    joined = attach_key_values(
        vectors, scratch.store(known), ["label", "embedding"], "copies", ["n_links", "smallest"], null_safe=False,
        max_hot_keys=MAX_HOT_VECTORS, min_hot_rows=MIN_HOT_ROWS,
    )
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )

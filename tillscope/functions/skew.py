"""Attaching per-key values back to rows when a few keys hold most of the rows.

A per-line report joins key-level results (a duplicate count, a pair's
promotion status) back to every line. A plain shuffle join sends all lines of
one key to one task, and adaptive skew splitting cannot be relied on here:
re-sent copies of a line are identical rows, so their shuffle blocks compress
to almost nothing and never look large.

So keys are split by how many rows carry them. A key is hot when it holds at
least ``max(min_hot_rows, total_rows / max_hot_keys)`` rows; there can be at
most ``max_hot_keys`` such keys, so the hot keys' values are broadcast (a size
bound that follows from the threshold) and joined where the rows were read.
Only the rows of the other keys are shuffled. Rows that can match nothing,
because a key part is null, are not shuffled either.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10_000
MIN_HOT_ROWS = 100_000


def _matches(left: str, right: str, keys: list[str], null_safe: bool) -> Column:
    pairs = [
        F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        if null_safe
        else F.col(f"{left}.{k}") == F.col(f"{right}.{k}")
        for k in keys
    ]
    return reduce(lambda a, b: a & b, pairs)


def attach_key_values(
    rows: DataFrame,
    per_key: DataFrame,
    keys: list[str],
    rows_column: str,
    values: list[str],
    null_safe: bool = True,
    max_hot_keys: int = MAX_HOT_KEYS,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """``rows`` with ``values`` of ``per_key`` left-joined on ``keys``, hot keys split.

    ``per_key`` has one row per key and, in ``rows_column``, how many of
    ``rows`` carry that key. Keys compare null-safe unless ``null_safe`` is
    false. Rows without a matching key get null values.
    """
    total = per_key.select(F.sum(rows_column)).scalar()
    threshold = F.greatest(F.lit(float(min_hot_rows)), total / F.lit(float(max_hot_keys)))
    hot = per_key.where(F.col(rows_column) >= threshold).select(
        *keys, *[F.col(v).alias(f"_hot_{v}") for v in values], F.lit(True).alias("_hot")
    )
    cold = per_key.where(F.col(rows_column) < threshold).select(*keys, *values)
    # At most max_hot_keys rows by the choice of threshold.
    tagged = rows.alias("r").join(F.broadcast(hot).alias("h"), _matches("r", "h", keys, null_safe), "left")
    stays = F.col("h._hot").isNotNull()
    if not null_safe:
        stays = stays | reduce(Column.__or__, [F.col(f"r.{k}").isNull() for k in keys])
    in_place = tagged.where(stays).select(
        *[F.col(f"r.{c}") for c in rows.columns], *[F.col(f"h._hot_{v}").alias(v) for v in values]
    )
    shuffled = tagged.where(~stays).select(*[F.col(f"r.{c}") for c in rows.columns]).alias("t")
    joined = shuffled.join(cold.alias("c"), _matches("t", "c", keys, null_safe), "left").select(
        *[F.col(f"t.{c}") for c in rows.columns], *[F.col(f"c.{v}").alias(v) for v in values]
    )
    return in_place.unionByName(joined)

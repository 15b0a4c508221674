"""Ordered reports: top-n lists and full rankings with a 1-based rank column.

Sort orders always end with the row's key columns, so ties resolve the same
way on every run and every partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.plans.workspace import shared_dir

# Bits of monotonically_increasing_id() that hold the row's position within its
# partition; the partition index sits above them.
_ROW_BITS = 33


def asc(name: str) -> Column:
    """Ascending, missing values last."""
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    """Descending, missing values last."""
    return F.col(name).desc_nulls_last()


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its own
    best ``n``), so only ``n`` rows per task ever move; the rank is then
    numbered over those ``n`` rows.
    """
    limited = df.orderBy(*order).limit(n)
    ranked = limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns]).orderBy(rank_col)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in ``order``, numbered without a single task.

    The rows are range-partitioned and sorted by ``order``; each row's position
    within its partition comes from ``monotonically_increasing_id``, and a
    small per-partition count table (one row per partition) supplies the
    offsets. Equal sort keys always share a partition, and the order is total
    when it ends with the key columns.

    Range boundaries come from a sample, so the sorted, tagged rows are
    checkpointed to the session's checkpoint folder once: the counts and the
    numbering then read the same partitions, also after an executor is lost.
    This runs a job when called.
    """
    shared_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_rid", _ROW_BITS)).withColumn(
        "_pos", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: bounded by the shuffle partition count, not the data.
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("int")
    )
    return ranked.select(rank_col, *df.columns)

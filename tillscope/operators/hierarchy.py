"""Sales at every level of the product hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import is_promo_line, zero_if_null
from tillscope.schema import ITEM, QUANTITY, SALES

LEVELS = ["Category", "Department", "Sub_Department", "Section"]
ALL = "(All)"
SUMS = ["units", "total_sales", "promo_sales"]


def sales_by_hierarchy(lines: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Lines, items, units and sales from the whole chain (level 0) down to the section (level 4).

    A line without one of a level's names is left out there, but counts above.
    Lines are first summed per section and item; the levels are made of these
    sums, so that no level reads the lines again.
    """
    items = lines.groupBy(*LEVELS, ITEM).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(QUANTITY).alias("units"),
        F.sum(SALES).alias("total_sales"),
        F.sum(F.when(is_promo_line(threshold), F.col(SALES))).alias("promo_sales"),
    )
    # Names known from the top without a gap.
    depth = F.lit(len(LEVELS))
    for level in reversed(range(len(LEVELS))):
        depth = F.when(F.col(LEVELS[level]).isNull(), level).otherwise(depth)
    levels = items.withColumn("level", F.explode(F.sequence(F.lit(0), depth)))
    masked = levels.select(
        "level",
        *[F.when(F.col("level") > i, F.col(c)).otherwise(ALL).alias(c) for i, c in enumerate(LEVELS)],
        ITEM, "lines", *SUMS,
    )
    group = ["level", *LEVELS]
    once = masked.groupBy(*group, ITEM).agg(F.sum("lines").alias("lines"), *[F.sum(s).alias(s) for s in SUMS])
    # The chain has a row even without lines.
    chain = lines.sparkSession.range(1).select(F.lit(0).alias("level"), *[F.lit(ALL).alias(c) for c in LEVELS])
    return (
        once.unionByName(chain, allowMissingColumns=True)
        .groupBy(*group)
        .agg(
            F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
            F.count(ITEM).alias("items"),
            *[zero_if_null(F.sum(s)).alias(s) for s in SUMS],
        )
    )

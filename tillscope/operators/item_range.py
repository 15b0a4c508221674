"""How many different items a store sells over any span of days, from small daily summaries.

Distinct counts can't be added up over days, but theta sketches can be united:
one sketch per store and day answers every span of days without the lines.
Up to 2^13 items the numbers are exact; beyond, the standard error is 1.1%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.schema import ITEM, SALE_DATE, STORE

VALUES_LOG2 = 13


def daily_item_sketches(lines: DataFrame) -> DataFrame:
    """(store, day, sketch) for every store and day with a line; days without an item code have an empty sketch."""
    dated = lines.where(F.col(STORE).isNotNull() & F.col(SALE_DATE).isNotNull())
    return dated.groupBy(STORE, SALE_DATE).agg(F.theta_sketch_agg(ITEM, VALUES_LOG2).alias("sketch"))


def distinct_items(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(store, items): different items sold from ``first`` to ``last``, both included."""
    within = sketches.where(F.col(SALE_DATE).between(F.lit(first), F.lit(last)))
    united = F.theta_union_agg("sketch", VALUES_LOG2)
    return within.groupBy(STORE).agg(F.theta_sketch_estimate(united).alias("items"))


def distinct_items_until(sketches: DataFrame, days: int = 28) -> DataFrame:
    """(store, period_end, items) for every summarised day: different items over the ``days`` days that end on it."""
    end = F.explode(F.sequence(F.col(SALE_DATE), F.date_add(SALE_DATE, days - 1)))
    spread = sketches.select(STORE, end.alias("period_end"), "sketch", F.col(SALE_DATE).alias("day"))
    united = spread.groupBy(STORE, "period_end").agg(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", VALUES_LOG2)).alias("items"),
        F.bool_or(F.col("day") == F.col("period_end")).alias("has_lines"),
    )
    return united.where("has_lines").drop("has_lines")

"""List prices for lines that lack one, as last known for the same item in the same store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import bad_list_price
from tillscope.functions.skew import attach_key_values
from tillscope.operators.promotions import PAIR
from tillscope.schema import RRP, SALE_DATE


def known_list_prices(lines: DataFrame) -> DataFrame:
    """Per store, item and day with a line: the list price in force and the day it was last seen.

    That is the lowest list price above zero on the latest day up to this one
    that has any; later prices never count. ``lacking`` counts the day's lines
    without a list price.
    """
    days = lines.select(*PAIR, SALE_DATE, RRP).dropna(subset=[*PAIR, SALE_DATE]).groupBy(*PAIR, SALE_DATE).agg(
        F.min(F.when(~bad_list_price(), F.col(RRP))).alias("price"), F.count_if(bad_list_price()).alias("lacking")
    )
    until = Window.partitionBy(*PAIR).orderBy(SALE_DATE).rowsBetween(Window.unboundedPreceding, 0)
    seen = F.when(F.col("price").isNotNull(), F.struct(F.col(SALE_DATE).alias("day"), "price"))
    latest = days.withColumn("latest", F.last(seen, ignorenulls=True).over(until))
    return latest.select(*PAIR, SALE_DATE, "lacking", F.col("latest.day").alias("known_on"), F.col("latest.price").alias("list_price"))


def lines_without_list_price(lines: DataFrame) -> DataFrame:
    """The lines without a list price above zero, each with ``known_on`` and ``list_price`` where one was known."""
    known = known_list_prices(lines).where("lacking > 0")
    return attach_key_values(
        lines.where(bad_list_price()), known, [*PAIR, SALE_DATE], "lacking", ["known_on", "list_price"], null_safe=False
    )


def with_known_list_prices(lines: DataFrame, lacking: DataFrame) -> DataFrame:
    """``lines`` with the list prices found in ``lacking``, its own result of ``lines_without_list_price``."""
    found = lacking.withColumn(RRP, F.coalesce("list_price", RRP)).select(lines.columns)
    return lines.where(~bad_list_price()).unionByName(found)

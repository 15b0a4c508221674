"""Every supplier in turn as the focal one, compared with all others, in one pass over the price cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import zero_if_null
from tillscope.operators.pricing import CELL
from tillscope.schema import SUPPLIER


def _side_price(weighted: Column, units: Column, unpriced: Column) -> Column:
    """Weighted price of one side of a cell; null without units or with a supplier that has no price."""
    return F.when((units > 0) & (unpriced == 0), weighted / units)


def price_index_by_supplier(cell_prices: DataFrame) -> DataFrame:
    """The price index cells of every supplier against all others in the same cell.

    The others are summed from the rows before and after the supplier's own,
    never by taking its share off a total, so that equal amounts cancel out
    exactly. A cell has one row per supplier that sells in it.
    """
    cell = Window.partitionBy(*CELL).orderBy(SUPPLIER)
    before, after = cell.rowsBetween(Window.unboundedPreceding, -1), cell.rowsBetween(1, Window.unboundedFollowing)

    def of_others(value: Column) -> Column:
        return zero_if_null(F.sum(value).over(before)) + zero_if_null(F.sum(value).over(after))

    weighted, unpriced = F.col("avg_price") * F.col("units"), F.col("avg_price").isNull().cast("int")
    others = cell_prices.select(
        *CELL, SUPPLIER, "avg_price", "units",
        of_others(weighted).alias("w"), of_others(F.col("units")).alias("u"), of_others(unpriced).alias("m"),
        of_others(F.lit(1)).alias("n"),
    )
    focal = _side_price(weighted, F.col("units"), unpriced)
    indexed = others.select(
        SUPPLIER, *CELL, focal.alias("focal_avg_price"), F.col("units").alias("focal_units"),
        _side_price(F.col("w"), F.col("u"), F.col("m")).alias("peer_avg_price"),
        F.when(F.col("n") > 0, F.col("u")).alias("peer_units"),
    )
    return indexed.withColumn("price_index", F.try_divide("focal_avg_price", "peer_avg_price"))


def rollup_by_supplier(index: DataFrame, cell_prices: DataFrame) -> DataFrame:
    """One row per supplier of ``index``: its cells and its headline price index.

    Its peers are averaged over all priced cells, also those without the
    supplier. These come from a total over all cells, in which the supplier's
    own cells are replaced by their peer side.
    """
    cells = cell_prices.groupBy(*CELL).agg(
        F.sum("units").alias("all_units"),
        _side_price(F.sum(F.col("avg_price") * F.col("units")), F.sum("units"), F.count_if(F.col("avg_price").isNull())).alias("all_price"),
    )

    def priced(side: str) -> list[Column]:
        price, units = F.col(f"{side}_price"), F.col(f"{side}_units")
        known = price.isNotNull()
        return [
            zero_if_null(F.sum(F.when(known, price * units))).alias(f"{side}_w"),
            zero_if_null(F.sum(F.when(known, units))).alias(f"{side}_u"),
            F.count_if(known).alias(f"{side}_n"),
        ]

    total = cells.agg(*priced("all")).toDF("total_w", "total_u", "total_n")
    own = index.withColumnsRenamed({"focal_avg_price": "focal_price", "peer_avg_price": "peer_price"}).join(cells, CELL)
    sums = own.groupBy(SUPPLIER).agg(F.count(F.lit(1)).alias("index_rows"), *reduce(list.__add__, [priced(s) for s in ("focal", "peer", "all")]))
    # One row in ``total``.
    joined = sums.join(F.broadcast(total))
    peer = {c: F.col(f"total_{c}") - F.col(f"all_{c}") + F.col(f"peer_{c}") for c in "wun"}
    return joined.select(
        SUPPLIER, "index_rows",
        F.when(F.col("focal_n") > 0, F.col("focal_w") / F.col("focal_u")).alias("focal_avg_price_rollup"),
        F.when(peer["n"] > 0, peer["w"] / peer["u"]).alias("peer_avg_price_rollup"),
    ).withColumn("price_index_rollup", F.try_divide("focal_avg_price_rollup", "peer_avg_price_rollup"))


def report_folder(supplier: Column) -> Column:
    """A folder name that no two suppliers share: what is readable of the name, and a digest of all of it."""
    readable = F.substring(F.regexp_replace(F.lower(supplier), "[^a-z0-9]+", "-"), 1, 40)
    return F.concat(readable, F.lit("-"), F.substring(F.sha2(supplier, 256), 1, 16))

"""Price index: how a focal supplier is priced against its peers, cell by cell.

A cell is (store, sub-department, section). Each supplier's mean realised
price and net units in a cell are combined into a unit-weighted price for the
focal side (suppliers whose name matches a pattern) and for the peer side
(all other suppliers); their ratio is the price index, above 1 when the focal
supplier is dearer.

Plan shape: two stacked aggregations over the lines (supplier within cell,
then cell) and one global aggregate for the roll-up. Both sides of a cell come
from one conditional aggregate, so there is no join between focal and peer
tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import zero_if_null
from tillscope.schema import PRICE, QUANTITY, SECTION, STORE, SUB_DEPARTMENT, SUPPLIER

CELL = [STORE, SUB_DEPARTMENT, SECTION]


def is_focal(pattern: str, column: str = SUPPLIER) -> Column:
    """The supplier name matches the regular expression ``pattern``, ignoring case."""
    return F.col(column).rlike("(?i)" + pattern)


def supplier_cell_prices(lines: DataFrame) -> DataFrame:
    """Per cell and supplier (all present): unweighted mean line price and net units."""
    keys = CELL + [SUPPLIER]
    present = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        present = present & F.col(k).isNotNull()
    return (
        lines.where(present)
        .groupBy(*keys)
        .agg(F.avg(PRICE).alias("avg_price"), zero_if_null(F.sum(QUANTITY)).alias("units"))
    )


def focal_suppliers(lines: DataFrame, pattern: str) -> DataFrame:
    """Every distinct supplier name with whether it belongs to the focal supplier."""
    names = lines.where(F.col(SUPPLIER).isNotNull()).select(SUPPLIER).distinct()
    return names.select(SUPPLIER, is_focal(pattern).alias("is_focal"))


def _side(flag: Column, prefix: str) -> list[Column]:
    """Aggregates for one side of a cell: weighted price and units.

    The weighted price is null when the side has no units in total, or when
    any of its suppliers has no price (for example it only had returns).
    """
    units = F.sum(F.when(flag, F.col("units")))
    weighted = F.sum(F.when(flag, F.col("avg_price") * F.col("units")))
    unpriced = F.count_if(flag & F.col("avg_price").isNull())
    price = F.when((units > 0) & (unpriced == 0), F.try_divide(weighted, units))
    return [price.alias(f"{prefix}_avg_price"), units.alias(f"{prefix}_units")]


def price_index_from(cell_prices: DataFrame, pattern: str) -> DataFrame:
    """Per cell with any supplier: focal and peer weighted prices, units and their ratio."""
    focal = is_focal(pattern)
    per_cell = cell_prices.groupBy(*CELL).agg(*_side(focal, "focal"), *_side(~focal, "peer"))
    return per_cell.withColumn(
        "price_index", F.try_divide(F.col("focal_avg_price"), F.col("peer_avg_price"))
    )


def price_index(lines: DataFrame, pattern: str) -> DataFrame:
    """The price index table of the focal supplier named by ``pattern``."""
    return price_index_from(supplier_cell_prices(lines), pattern)


def _rollup(prefix: str) -> Column:
    price, units = F.col(f"{prefix}_avg_price"), F.col(f"{prefix}_units")
    both = price.isNotNull() & units.isNotNull()
    return F.try_divide(F.sum(F.when(both, price * units)), F.sum(F.when(both, units)))


def price_index_rollup(index: DataFrame) -> DataFrame:
    """One headline row: unit-weighted focal and peer prices over their priced cells.

    Each side is averaged over all of its own priced cells, including cells
    where the other side is absent, so a change in product mix moves the
    roll-up even when no like-for-like price changed.
    """
    sides = index.agg(
        _rollup("focal").alias("focal_avg_price_rollup"),
        _rollup("peer").alias("peer_avg_price_rollup"),
    )
    return sides.withColumn(
        "price_index_rollup",
        F.try_divide(F.col("focal_avg_price_rollup"), F.col("peer_avg_price_rollup")),
    )

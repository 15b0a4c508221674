"""Column expressions shared by the operators.

All are plain Spark SQL expressions, so they stay inside whole-stage codegen.
Null handling follows one rule set throughout: a comparison with a missing
value is false, a division by zero is null, and an empty sum is zero where the
metric is a count of units.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscope.schema import LINE_NAMES, PRICE, QUANTITY, RRP, SALES


def false_if_null(condition: Column) -> Column:
    """A predicate that treats an unknown result as false."""
    return F.coalesce(condition, F.lit(False))


def realised_unit_price(quantity: str = QUANTITY, sales: str = SALES) -> Column:
    """Line value divided by units, only for lines that sold a positive quantity."""
    return F.when(F.col(quantity) > 0, F.try_divide(F.col(sales), F.col(quantity)))


def round_half_even(column: Column, places: int = 4) -> Column:
    """Scale, round half to even, unscale: the rounding of a NumPy-style round().

    Spark's ``bround`` rounds the decimal expansion instead, which differs on
    values such as 6/192 that sit just below a tie in binary.
    """
    scale = float(10**places)
    return F.rint(column * F.lit(scale)) / F.lit(scale)


def zero_if_null(column: Column) -> Column:
    return F.coalesce(column, F.lit(0.0))


def any_null(names: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(n).isNull() for n in names])


def missing_any(names: list[str] = LINE_NAMES) -> Column:
    """True when any canonical column of the line, including the price, is missing."""
    return any_null(names)


def negative_quantity() -> Column:
    return false_if_null(F.col(QUANTITY) < 0)


def bad_list_price() -> Column:
    return F.col(RRP).isNull() | (F.col(RRP) <= 0)


def extreme_price(factor: float = 10.0) -> Column:
    """Realised price more than ``factor`` times above or below the list price."""
    price, rrp = F.col(PRICE), F.col(RRP)
    return false_if_null((price > F.lit(factor) * rrp) | (price < F.lit(1.0 / factor) * rrp))


def discount_depth() -> Column:
    """Share of the list price given away; negative when sold above list."""
    return F.try_divide(F.col(RRP) - F.col(PRICE), F.col(RRP))


def is_promo_line(threshold: float = 0.10) -> Column:
    """The line sold at or below (1 - threshold) of its list price."""
    return false_if_null(F.col(PRICE) <= F.lit(1.0 - threshold) * F.col(RRP))


def safe_mean(total: Column, count: Column) -> Column:
    """Mean from a pre-aggregated sum and count; null when nothing was counted."""
    return F.when(count > 0, total / count)

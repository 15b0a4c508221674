"""Exact quantiles without sorting a column.

A quantile sketch first gives two values that enclose each wanted quantile
closely. Counting the rows below and between them shows whether they do, and
where the quantile stands among the rows between. Where many different values
may still lie between them, they are sketched again, which leaves less than a
thousandth of the rows each time. Only the values between the last two bounds
are then sorted. The driver holds two bounds per quantile, and nothing is
stored on the way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

# The rank error of a sketch is at most the number of rows / ACCURACY; bounds are taken twice as far apart.
ACCURACY = 10_000
MARGIN = 2 / ACCURACY
# Values that one task sorts at most, per quantile.
MAX_SORTED = 1_000_000


@dataclass
class Bounds:
    """Two values that enclose the order statistics around one quantile of one column."""

    column: str
    position: float  # of the quantile among all n rows, from 0
    low: float
    high: float
    below: int = 0  # rows less than low
    at_low: int = 0
    between: int = 0
    at_high: int = 0

    def around(self, value: Column) -> Column:
        return (value >= F.lit(self.low)) & (value <= F.lit(self.high))

    def inside(self, value: Column) -> Column:
        return (value > F.lit(self.low)) & (value < F.lit(self.high))


def _one_row(table: DataFrame, aggregates: dict[str, Column]) -> Row:
    return table.agg(*[a.alias(name) for name, a in aggregates.items()]).first()


def _counted(table: DataFrame, found: list[Bounds]) -> None:
    """Count the rows below, at and between all bounds in one pass."""
    aggregates = {}
    for i, b in enumerate(found):
        value = F.col(b.column)
        aggregates |= {
            f"below{i}": F.count_if(value < F.lit(b.low)),
            f"at_low{i}": F.count_if(value == F.lit(b.low)),
            f"between{i}": F.count_if(b.inside(value)),
            f"at_high{i}": F.count_if((value == F.lit(b.high)) & (value > F.lit(b.low))),
        }
    row = _one_row(table, aggregates)
    for i, b in enumerate(found):
        b.below, b.at_low, b.between, b.at_high = (row[f"{c}{i}"] for c in ("below", "at_low", "between", "at_high"))


def _first_bounds(table: DataFrame, columns: list[str], quantiles: list[float]) -> tuple[list[Bounds], dict]:
    shares = [min(max(q + side, 0.0), 1.0) for q in quantiles for side in (-MARGIN, MARGIN)]
    aggregates = {}
    for i, c in enumerate(columns):
        sketch = F.percentile_approx(c, shares, ACCURACY)
        aggregates |= {f"n{i}": F.count(c), f"sketch{i}": sketch, f"range{i}": F.array(F.min(c), F.max(c))}
    row = _one_row(table, aggregates)
    found = [
        Bounds(c, q * (row[f"n{i}"] - 1), *row[f"sketch{i}"][2 * j : 2 * j + 2])
        for i, c in enumerate(columns)
        if row[f"n{i}"]
        for j, q in enumerate(quantiles)
    ]
    return found, {c: row[f"range{i}"] for i, c in enumerate(columns)}


def _narrowed(table: DataFrame, wide: list[Bounds]) -> None:
    """Bring bounds with many rows between them closer together."""
    aggregates = {}
    for i, b in enumerate(wide):
        start = b.below + b.at_low
        shares = [(math.floor(b.position) - start) / b.between - MARGIN, (math.ceil(b.position) - start) / b.between + MARGIN]
        limited = [min(max(s, 0.0), 1.0) for s in shares]
        aggregates[f"sketch{i}"] = F.percentile_approx(F.when(b.inside(F.col(b.column)), F.col(b.column)), limited, ACCURACY)
    row = _one_row(table, aggregates)
    for i, b in enumerate(wide):
        low, high = row[f"sketch{i}"]
        start = b.below + b.at_low
        if math.floor(b.position) >= start:
            b.low = low
        if math.ceil(b.position) < start + b.between:
            b.high = high


def exact_quantiles(
    table: DataFrame, columns: list[str], quantiles: list[float], max_sorted: int = MAX_SORTED
) -> DataFrame:
    """(column_name, quantiles) for the numeric ``columns`` of ``table`` that have a value.

    Each quantile q interpolates linearly between the order statistics at
    ranks floor(q * (n - 1)) and ceil(q * (n - 1)) of the n values that are
    not null. Runs a few counting passes when called.
    """
    typed = table.select(*[F.col(c).cast("double").alias(c) for c in columns])
    found, ranges = _first_bounds(typed, columns, quantiles)
    schema = "column_name string, quantiles array<double>"
    if not found:
        return table.sparkSession.createDataFrame([], schema)
    open_ones = found
    while open_ones:
        _counted(typed, open_ones)
        missed = []
        for b in open_ones:
            if math.floor(b.position) < b.below:
                b.low = ranges[b.column][0]
                missed.append(b)
            if math.ceil(b.position) >= b.below + b.at_low + b.between + b.at_high:
                b.high = ranges[b.column][1]
                missed.append(b)
        wide = [b for b in open_ones if b.between > max_sorted and b not in missed]
        if wide:
            _narrowed(typed, wide)
        open_ones = [b for b in open_ones if b in missed or b in wide]

    # Few rows lie within the bounds; equal values are counted before they move.
    near = F.array(*[
        F.when(b.around(F.col(b.column)), F.struct(F.lit(i).alias("i"), F.col(b.column).alias("value"))) for i, b in enumerate(found)
    ])
    values = typed.select(F.explode(F.array_compact(near)).alias("near")).groupBy("near.i", "near.value").count()
    wanted = table.sparkSession.createDataFrame(
        [(i, b.column, b.position, b.below) for i, b in enumerate(found)], "i int, column_name string, position double, below long"
    )
    until = F.sum("count").over(Window.partitionBy("i").orderBy("value")) + F.col("below")
    # One row per quantile.
    placed = values.join(F.broadcast(wanted), "i").withColumn("until", until)

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("until") > rank, F.col("value")))

    ends = placed.groupBy("column_name", "i", "position").agg(
        at(F.floor("position")).alias("low"), at(F.ceil("position")).alias("high")
    )
    value = F.col("low") + (F.col("position") - F.floor("position")) * (F.col("high") - F.col("low"))
    ordered = F.array_sort(F.collect_list(F.struct("i", value.alias("value"))))
    return ends.groupBy("column_name").agg(F.transform(ordered, lambda x: x["value"]).alias("quantiles"))

"""Names that differ by one typing error.

Two names are one error apart if one character was added, left out or
replaced, or two neighbours were swapped. Such names always become equal when
at most one character is taken out of each, so names are joined on what is
left of them after each single removal, and only names that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.cleaning import same_name
from tillscope.schema import DESCRIPTION, SUPPLIER

CHECKED = (SUPPLIER, DESCRIPTION)


def counted_names(lines: DataFrame, columns: tuple[str, ...] = CHECKED) -> DataFrame:
    """(column_name, name, lines) for every name, whatever its case and spaces."""
    named = lines.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), same_name(F.col(c)).alias("name")) for c in columns])).alias("n"))
    return named.select("n.*").where("name != ''").groupBy("column_name", "name").agg(F.count(F.lit(1)).alias("lines"))


def _shortened(names: DataFrame, side: str) -> DataFrame:
    """Each name whole (place 0) and without its character at every place, as a key with the name's digits."""
    name, place = F.col("name"), F.col("place")
    digits = F.regexp_replace(name, "[^0-9]", "")
    rest = F.when(place == 0, name).otherwise(
        F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.length(name)))
    )
    placed = names.withColumn("place", F.explode(F.sequence(F.lit(0), F.length(name))))
    return placed.select(
        "column_name",
        F.xxhash64(digits, rest).alias("key"),
        name.alias(side),
        F.col("lines").alias(f"{side}_lines"),
        place.alias(f"{side}_place"),
        digits.alias(f"{side}_digits"),
        F.when(place > 0, F.substring(name, place, F.lit(1))).alias(f"{side}_out"),
    )


def _one_error() -> Column:
    """Whether names ``a`` and ``b`` that met are one error apart."""
    swapped = (F.length("a") == F.length("b")) & (F.abs(F.col("a_place") - F.col("b_place")) == 1) & (F.col("a_out") == F.col("b_out"))
    distance = F.levenshtein("a", "b", 2)
    return (distance == 1) | (distance == 2) & swapped


def misspelled_names(lines: DataFrame, columns: tuple[str, ...] = CHECKED) -> DataFrame:
    """Pairs of names one typing error apart, the less common one first.

    Names with different digits are different products, such as "1kg" and
    "2kg", and never match. Of equally common names, the first in code point
    order is the likely one.
    """
    names = counted_names(lines, columns)
    met = _shortened(names, "a").join(_shortened(names, "b"), ["column_name", "key"])
    found = met.where((F.col("a") < F.col("b")) & (F.col("a_digits") == F.col("b_digits")) & _one_error())
    found = found.select("column_name", "a", "b", "a_lines", "b_lines").distinct()
    first_likely = F.col("a_lines") >= F.col("b_lines")

    def chosen(condition: Column, yes: str, no: str, name: str) -> Column:
        return F.when(condition, F.col(yes)).otherwise(F.col(no)).alias(name)

    return found.select(
        "column_name",
        chosen(first_likely, "b", "a", "name"),
        chosen(first_likely, "a", "b", "likely_name"),
        chosen(first_likely, "b_lines", "a_lines", "lines"),
        chosen(first_likely, "a_lines", "b_lines", "likely_lines"),
    )

"""One row per till line, and one spelling per name.

Tills write the same store, supplier or description with other spaces or
letter case. Two values are the same name if they are equal after removing
outer spaces, joining runs of spaces and lower-casing. Each name takes the
spelling that most lines use; of equally common ones, the first in code point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Corrections of one column that are joined where the lines were read: about 100 MB.
MAX_BROADCAST_CORRECTIONS = 500_000
NAME_COLUMNS = ("Store_Name", "Description", "Category", "Department", "Sub_Department", "Section", "Supplier")


def same_name(value: Column) -> Column:
    """What all spellings of one name have in common."""
    return F.lower(F.regexp_replace(F.trim(value), " +", " "))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; rows that share it are copies of one line."""
    return lines.dropDuplicates(["line_id"])


def spelling_corrections(lines: DataFrame) -> DataFrame:
    """(column_name, value, spelling) for every value of a name column that gives way to a more common spelling."""
    values = lines.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in NAME_COLUMNS])).alias("v")
    ).select("v.*")
    counted = values.where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    counted = counted.withColumn("name", same_name(F.col("value")))
    first = F.min(F.struct(-F.col("n"), F.col("value").alias("spelling")))["spelling"]
    chosen = counted.groupBy("column_name", "name").agg(first.alias("spelling"))
    return counted.join(chosen, ["column_name", "name"]).where("value != spelling").select("column_name", "value", "spelling")


def unify_spellings(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """``lines`` with every value named in ``corrections`` replaced; nulls and all other columns stay.

    ``corrections`` is read once to count them and once per column, so store
    it first when it is computed from many lines. Lines are shuffled only for
    a column with more than ``MAX_BROADCAST_CORRECTIONS`` corrections.
    """
    columns = lines.columns
    counts = dict(corrections.groupBy("column_name").count().collect())
    for name in [c for c in NAME_COLUMNS if c in counts]:
        wrong = corrections.where(F.col("column_name") == name).select(
            F.col("value").alias(name), F.col("spelling").alias("_spelling")
        )
        if counts[name] <= MAX_BROADCAST_CORRECTIONS:
            wrong = F.broadcast(wrong)
        lines = lines.join(wrong, name, "left").withColumn(name, F.coalesce("_spelling", name)).drop("_spelling")
    return lines.select(columns)

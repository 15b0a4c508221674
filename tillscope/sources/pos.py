"""Typed point-of-sale lines: read, validate and project onto the line table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.functions.columns import realised_unit_price
from tillscope.schema import PRICE, SOURCE_COLUMNS

_ACCEPTED_TYPES = {
    "string": (T.StringType, T.VarcharType, T.CharType),
    "double": (T.DoubleType, T.FloatType, T.DecimalType, T.IntegerType, T.LongType, T.ShortType),
    "date": (T.DateType, T.TimestampType, T.TimestampNTZType),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet in ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def validate_line_schema(df: DataFrame) -> None:
    """Raise ``ValueError`` unless all 13 source columns exist with usable types."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, kind in SOURCE_COLUMNS:
        if name not in fields:
            problems.append(f"missing column {name}")
        elif not isinstance(fields[name], _ACCEPTED_TYPES[kind]):
            problems.append(f"{name} is {fields[name].simpleString()}, expected {kind}")
    if problems:
        raise ValueError("line table does not match the line schema: " + "; ".join(problems))


def normalise_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project typed lines onto the 14-column line table.

    Values are copied unchanged (no trimming or case folding); the realised
    unit price is added. Columns named in ``keep`` (such as a line id) are
    carried in front for lineage.
    """
    validate_line_schema(raw)
    typed = [F.col(name).cast(kind).alias(name) for name, kind in SOURCE_COLUMNS]
    projected = raw.select(*[F.col(k) for k in keep], *typed)
    return projected.withColumn(PRICE, realised_unit_price())


def load_pos_parquet(spark: SparkSession, path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read a Parquet line export and return the 14-column line table."""
    return normalise_lines(spark.read.parquet(path), keep=keep)


def read_lines(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The line table of the ``pos_lines`` table stored in ``tables_dir``."""
    return load_pos_parquet(spark, table_path(tables_dir, "pos_lines"), keep=keep)

"""Writing result tables and reading them back with their fixed schemas.

Tables are written as directories of CSV part files with a header (null is an
empty field), optionally also as Parquet, always replacing what was there.
Values are written exactly as they are: leading and trailing spaces in text
are kept, and doubles are written in a form that reads back to the same
value.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillscope.schema import RESULT_SCHEMAS

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An unquoted empty field reads as null and a quoted empty field ("") as the
# empty string; the null marker is set to a character that never occurs so
# that the quoted empty string is not also read as null.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "\u0000",
}


def table_dir(out_dir: str, name: str, fmt: str = "csv") -> str:
    """Directory of result table ``name`` in format ``fmt`` under ``out_dir``."""
    return os.path.join(out_dir, name if fmt == "csv" else f"{name}.{fmt}")


def write_table(df: DataFrame, out_dir: str, name: str, also_parquet: bool = False) -> int:
    """Write ``df`` as CSV (and optionally Parquet) under ``out_dir``; return its row count.

    The count is observed while the table is written, so it costs no extra
    pass. With a Parquet copy, the Parquet table is written first and the CSV
    is written from it, so both hold exactly the same rows without caching
    and without computing the table twice. A Parquet copy left by an earlier
    run is replaced even when none is asked for, so the formats never disagree.
    """
    observed = Observation(f"rows_{name}")
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    csv_dir = table_dir(out_dir, name)
    parquet_dir = table_dir(out_dir, name, "parquet")
    if also_parquet or _is_written(df.sparkSession, parquet_dir):
        counted.write.mode("overwrite").parquet(parquet_dir)
        df.sparkSession.read.parquet(parquet_dir).write.mode("overwrite").options(
            **CSV_WRITE_OPTIONS
        ).csv(csv_dir)
    else:
        counted.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(csv_dir)
    return int(observed.get["rows"])


def _is_written(spark: SparkSession, parquet_dir: str) -> bool:
    try:
        spark.read.parquet(parquet_dir)
        return True
    except AnalysisException:
        return False


def read_result(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Reload a written result table with its fixed schema.

    A table that was never written reloads as an empty table of that schema.
    """
    schema = RESULT_SCHEMAS[name]
    try:
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(table_dir(out_dir, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
        return spark.createDataFrame([], schema)


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Both tables, which have the same columns, hold the same rows equally often.

    Both are shuffled once: rows of one count up and rows of the other down.
    """
    counted = one.select("*", F.lit(1).alias("_copies")).unionAll(other.select("*", F.lit(-1).alias("_copies")))
    return counted.groupBy(*one.columns).agg(F.sum("_copies").alias("_copies")).where("_copies != 0").isEmpty()

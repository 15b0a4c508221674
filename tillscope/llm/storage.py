"""Intermediate tables in the cluster's shared folder, and safe column names.

Operators that use a computed table more than once write it as Parquet below
``spark.checkpoint.dir`` and read it back: the work runs once, lineage ends
there, and losing an executor costs nothing that was already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans.workspace import fresh_output_dir


class Scratch:
    """A new shared folder for the intermediate tables of one operator run."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = fresh_output_dir(spark, purpose)
        self._count = 0

    def store(self, table: DataFrame) -> DataFrame:
        """``table`` written once and read back."""
        return self.store_at(table)[0]

    def store_at(self, table: DataFrame) -> tuple[DataFrame, str]:
        """As ``store``, with the folder written, which ``remove`` can delete."""
        self._count += 1
        path = f"{self.folder}/{self._count:04d}"
        table.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path), path

    def remove(self, path: str) -> None:
        """Delete a folder that this run wrote and no longer reads."""
        if not path.startswith(f"{self.folder}/"):
            raise ValueError(f"not written by this run: {path}")
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def free_name(table: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``table`` has that name."""
    taken = {c.lower() for c in table.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted

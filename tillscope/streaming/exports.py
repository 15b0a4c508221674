"""Loading store exports continuously as files arrive.

Each arriving export lands as Parquet rows carrying the file's id, name,
arrival time and header next to each row's number and raw cells. Every
micro-batch is loaded with the same rules as the batch loader: headers are
resolved once per file in the batch, rows become line-table rows, and files
with an unsupported extension are listed instead. Both outputs are written to
per-batch folders that a replayed batch replaces, and the checkpoint records
which files were taken, so each file's rows are appended exactly once across
stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillscope.schema import LINE_SCHEMA
from tillscope.sources.exports import load_exports, rejected_files
from tillscope.streaming.changelog import BATCH_COLUMN, checkpoint_dir

LANDED_EXPORT_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp, header array<string>, "
    "row_no int, fields array<string>"
)
FILE_COLUMNS = ["file_id", "file_name", "received_at", "header"]
LOADED_SCHEMA = f"file_id bigint, row_no int, {LINE_SCHEMA}"
REJECTED_SCHEMA = "file_id bigint, file_name string, received_at timestamp, extension string"


def read_export_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(LANDED_EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _load_batch(out_dir: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        files = batch.select(*FILE_COLUMNS).dropDuplicates(["file_id"])
        rows = batch.select("file_id", "row_no", "fields")
        part = f"{BATCH_COLUMN}={batch_id}"
        rejected_files(files).write.mode("overwrite").parquet(
            os.path.join(out_dir, "rejected_files", part)
        )
        load_exports(files, rows).write.mode("overwrite").parquet(
            os.path.join(out_dir, "lines", part)
        )

    return load


def start_export_loading(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading landed export files into ``out_dir/lines`` (and ``rejected_files``)."""
    stream = read_export_stream(spark, landing_dir, max_files_per_trigger)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint_dir(out_dir))
        .foreachBatch(_load_batch(out_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        df = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
        return spark.createDataFrame([], schema)
    return df.drop(BATCH_COLUMN)


def loaded_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line loaded so far, with file and row lineage."""
    return _read(spark, os.path.join(out_dir, "lines"), LOADED_SCHEMA)


def loaded_rejected_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every file refused so far because of its extension."""
    # A file whose rows came in several batches was listed by each of them.
    listed = _read(spark, os.path.join(out_dir, "rejected_files"), REJECTED_SCHEMA)
    return listed.dropDuplicates(["file_id"])

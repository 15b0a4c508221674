"""Loading many delivered export files at once, each by its own header.

Stores deliver text files, Parquet files and workbooks whose columns differ in
name and order from file to file. Every file is parsed whole inside one task,
its header is matched to the canonical columns, and its cells become text;
numbers and dates are then parsed by the same rules as raw exports. A file
that can't be used gives no lines but is listed with the reason.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.columns import realised_unit_price
from tillscope.functions.parsing import null_if_token, parse_number, parse_sale_date
from tillscope.schema import HEADER_ALIASES, PRICE, SOURCE_COLUMNS
from tillscope.sources.files import resolve_aliases
from tillscope.sources.workbooks import sale_date_text, workbook_rows

TEXT_FORMATS = ("csv", "txt")
PARQUET_FORMATS = ("parquet", "pq")
WORKBOOK_FORMATS = ("xlsx",)
ALL_FORMATS = TEXT_FORMATS + PARQUET_FORMATS + WORKBOOK_FORMATS

CANONICAL = list(HEADER_ALIASES)
CELLS_SCHEMA = "file_name string, problem string, " + ", ".join(f"`{c}` string" for c in CANONICAL)


def _cell_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, dt.datetime):
        return value.date().isoformat()
    return value.isoformat() if isinstance(value, dt.date) else str(value)


def _table(extension: str, content: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header and rows of one file."""
    if extension in PARQUET_FORMATS:
        table = pq.read_table(io.BytesIO(content))
        columns = [[_cell_text(v) for v in column.to_pylist()] for column in table.columns]
        return table.column_names, [list(row) for row in zip(*columns)]
    if extension in WORKBOOK_FORMATS:
        rows = workbook_rows(content)
    else:
        text = content.decode("utf-8-sig")
        csv.field_size_limit(sys.maxsize)  # the reader refuses longer fields than this, at first 131,072 characters
        rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    if not rows:
        return [], []
    return [h or "" for h in rows[0]], rows[1:]


def _parse(formats: tuple[str, ...]):
    def parse_file(name: str, content: bytes) -> list[tuple]:
        extension = os.path.splitext(name)[1].lower().lstrip(".")
        nothing = (None,) * len(CANONICAL)
        if extension not in formats:
            return [(name, "format not supported", *nothing)]
        try:
            header, rows = _table(extension, content)
        except Exception as error:  # a damaged file fails in many ways, and none may stop the others
            return [(name, f"can't be read: {type(error).__name__}", *nothing)]
        chosen = resolve_aliases(header)
        places = [header.index(chosen[c]) if chosen[c] is not None else len(header) for c in CANONICAL]
        date = CANONICAL.index("Date_Of_Sale")
        out = []
        for row in rows:
            cells = [row[p] if p < min(len(row), len(header)) else None for p in places]
            if extension in WORKBOOK_FORMATS:
                cells[date] = sale_date_text(cells[date])
            out.append((name, None, *cells))
        return out

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                yield pd.DataFrame(parse_file(name, bytes(content)), columns=["file_name", "problem", *CANONICAL])

    return parse


def parse_files(files: DataFrame, formats: tuple[str, ...] = ALL_FORMATS) -> DataFrame:
    """Cells of all ``files`` (file_name, content) as text, and one row with a ``problem`` for each unusable file."""
    return files.select("file_name", "content").mapInPandas(_parse(formats), CELLS_SCHEMA)


def files_in_folder(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, content) of every file below ``path``."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return found.select(F.col("path").alias("file_name"), "content")


def unusable_files(cells: DataFrame) -> DataFrame:
    """(file_name, problem) of the files that gave no lines."""
    return cells.where("problem is not null").select("file_name", "problem")


def delivered_lines(cells: DataFrame) -> DataFrame:
    """The 14-column line table of parsed files."""
    parse = {"double": parse_number, "date": parse_sale_date}
    typed = [parse.get(kind, lambda text: text)(null_if_token(F.col(name))).alias(name) for name, kind in SOURCE_COLUMNS]
    return cells.where("problem is null").select(*typed).withColumn(PRICE, realised_unit_price())

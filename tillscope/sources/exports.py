"""Raw store exports: many files, each with its own header spelling and order.

``export_files`` holds one row per received file (name and raw header list);
``export_rows`` holds the raw text cells of every file row, aligned with the
file's header by position. Loading resolves each file's headers to the
canonical columns once per file, then projects every row with array lookups,
so the per-row work is native expressions only. Files with an unsupported
extension are listed and give no rows.

Each file's header positions are attached to its rows on the file id. A
file can hold a large share of all rows, so the rows are counted per file
first (one narrow pass) and files with many rows are joined map-side from a
broadcast of bounded size while the rest go through a shuffle join (see
``tillscope.functions.skew``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import realised_unit_price
from tillscope.functions.parsing import (
    clean_header,
    file_extension,
    null_if_token,
    parse_number,
    parse_sale_date,
)
from tillscope.functions.skew import attach_key_values
from tillscope.schema import (
    HEADER_ALIASES,
    PRICE,
    SOURCE_COLUMNS,
    SUPPORTED_EXTENSIONS,
)

TYPED_COLUMNS = [name for name, kind in SOURCE_COLUMNS if kind != "string"]


def _position_column(canonical: str) -> str:
    return f"_pos_{canonical}"


def _is_supported(file_name: Column) -> Column:
    return file_extension(file_name).isin(SUPPORTED_EXTENSIONS)


def rejected_files(files: DataFrame) -> DataFrame:
    """Files whose extension is not a supported format, with that extension."""
    return files.where(~_is_supported(F.col("file_name"))).select(
        "file_id", "file_name", "received_at", file_extension(F.col("file_name")).alias("extension")
    )


def with_header_positions(files: DataFrame) -> DataFrame:
    """Accepted files with the 1-based header position feeding each canonical column.

    Headers are cleaned, then the first alias of a canonical column that is
    present wins; if several headers clean to it, the leftmost counts. Null
    when no alias is present.
    """
    accepted = files.where(_is_supported(F.col("file_name")))
    cleaned = F.transform(F.col("header"), clean_header)
    positions = []
    for canonical, aliases in HEADER_ALIASES.items():
        found = [F.nullif(F.array_position(F.col("_clean"), alias), F.lit(0)) for alias in aliases]
        positions.append(F.coalesce(*found).cast("int").alias(_position_column(canonical)))
    return accepted.withColumn("_clean", cleaned).select(*files.columns, *positions)


def map_export_headers(files: DataFrame) -> DataFrame:
    """Per accepted file and canonical column: the raw header feeding it and its position."""
    mapped = with_header_positions(files)
    entries = [
        F.struct(
            F.lit(canonical).alias("canonical_column"),
            F.col(_position_column(canonical)).alias("source_position"),
        )
        for canonical in HEADER_ALIASES
    ]
    exploded = mapped.select("file_id", "header", F.explode(F.array(*entries)).alias("m"))
    return exploded.select(
        "file_id",
        "m.canonical_column",
        F.try_element_at(F.col("header"), F.col("m.source_position")).alias("source_header"),
        "m.source_position",
    )


def _raw_fields(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of accepted files with one raw text column per canonical column."""
    position_columns = [_position_column(c) for c in HEADER_ALIASES]
    rows_per_file = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("_file_rows"))
    positions = with_header_positions(files).select(
        "file_id", *position_columns, F.lit(True).alias("_accepted")
    )
    # Refused files are listed too, so that the rows of a large one are dropped where they were read.
    per_file = rows_per_file.join(positions, "file_id", "left")
    attached = attach_key_values(
        rows, per_file, ["file_id"], "_file_rows", [*position_columns, "_accepted"], null_safe=False
    )
    joined = attached.where(F.col("_accepted"))
    raw = [
        null_if_token(F.try_element_at(F.col("fields"), F.col(_position_column(c)))).alias(c)
        for c in HEADER_ALIASES
    ]
    return joined.select("file_id", "row_no", *[_position_column(c) for c in HEADER_ALIASES], *raw)


def _typed(name: str, kind: str) -> Column:
    raw = F.col(name)
    if kind == "double":
        return parse_number(raw).alias(name)
    if kind == "date":
        return parse_sale_date(raw).alias(name)
    return raw.alias(name)


def load_exports(files: DataFrame, rows: DataFrame) -> DataFrame:
    """The line table of all rows of accepted export files, with file and row lineage.

    Text stays exactly as exported (identifiers keep leading zeros); numbers
    and dates that do not parse become null.
    """
    raw = _raw_fields(files, rows)
    typed = raw.select("file_id", "row_no", *[_typed(n, k) for n, k in SOURCE_COLUMNS])
    return typed.withColumn(PRICE, realised_unit_price())


def export_parse_report(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per accepted file and typed column with a source header: raw values and parse failures.

    ``non_null_raw`` counts rows whose field is present and not a "no value"
    spelling; ``unparsed`` counts those that still parse to null.
    """
    raw = _raw_fields(files, rows)
    kinds = dict(SOURCE_COLUMNS)
    checks = [
        F.struct(
            F.lit(c).alias("canonical_column"),
            F.col(c).isNotNull().alias("present"),
            (F.col(c).isNotNull() & _typed(c, kinds[c]).isNull()).alias("failed"),
        )
        for c in TYPED_COLUMNS
    ]
    per_value = raw.select("file_id", F.explode(F.array(*checks)).alias("v")).select("file_id", "v.*")
    counts = per_value.groupBy("file_id", "canonical_column").agg(
        F.count_if("present").alias("non_null_raw"), F.count_if("failed").alias("unparsed")
    )
    grid = map_export_headers(files).where(
        F.col("canonical_column").isin(TYPED_COLUMNS) & F.col("source_position").isNotNull()
    )
    return grid.join(counts, ["file_id", "canonical_column"], "left").select(
        "file_id",
        "canonical_column",
        F.coalesce(F.col("non_null_raw"), F.lit(0)).cast("bigint").alias("non_null_raw"),
        F.coalesce(F.col("unparsed"), F.lit(0)).cast("bigint").alias("unparsed"),
    )

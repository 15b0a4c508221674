"""Streaming reports equal the batch reports after every line arrived, across a restart."""

from __future__ import annotations

import datetime as dt
import os

from compare import compare_frames
from tillscope.sources import exports
from tillscope.streaming import exports as stream_exports

# Lines are made up for the test: (line_id, store, item, day of March 2024,
# quantity, sales, list price, arrival day). The last batch holds a line for a
# day weeks earlier and a second copy of the first line.
ARRIVALS = [
    [
        (1, "S1", "10", 4, 2.0, 20.0, 10.0, 5),
        (2, "S1", "10", 5, 1.0, 8.0, 10.0, 6),
        (3, "S2", "10", 5, 1.0, 10.0, 10.0, 6),
    ],
    [
        (4, "S1", "10", 6, 3.0, 24.0, 10.0, 7),
        (5, "S1", "11", 6, 1.0, None, 5.0, 7),
        (6, None, "11", 6, 1.0, 5.0, 5.0, 7),
    ],
    [
        (7, "S2", "10", 1, 2.0, 16.0, 10.0, 30),
        (1, "S1", "10", 4, 2.0, 20.0, 10.0, 30),
        (8, "S2", "10", 2, -1.0, -10.0, 10.0, 30),
    ],
]


def raw_rows(batch):
    out = []
    for line_id, store, item, day, qty, sales, rrp, arrived in batch:
        out.append(
            (
                line_id, store, item, f"B{item}", f"ITEM {item}", "FOOD", "PANTRY", "OILS", "COOKING",
                qty, sales, rrp, "Acme", dt.date(2024, 3, day), dt.datetime(2024, 3, arrived, 2, 0),
            )
        )
    return out


def assert_same(actual, expected):
    problems = compare_frames(actual.toPandas(), expected.toPandas())
    assert not problems, "\n".join(problems)


def run_export_stream(spark, scratch, restart_after):
    """Land the files one by one, restarting the query after the arrivals named."""
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    query = stream_exports.start_export_loading(spark, landing, out)
    for n, (fid, name, received, header, rows) in enumerate(EXPORT_FILES):
        data = [(fid, name, received, header, row_no, fields) for row_no, fields in rows]
        staged = os.path.join(scratch, f"staged{n}")
        spark.createDataFrame(data, stream_exports.LANDED_EXPORT_SCHEMA).coalesce(1).write.parquet(staged)
        for part in os.listdir(staged):
            if part.startswith("part-") and part.endswith(".parquet"):
                os.replace(os.path.join(staged, part), os.path.join(landing, f"{n}-{part}"))
        query.processAllAvailable()
        if n in restart_after:
            query.stop()
            query = stream_exports.start_export_loading(spark, landing, out)
    query.processAllAvailable()
    query.stop()
    return out


# File and row contents are made up for the test.
EXPORT_FILES = [
    (1, "a.csv", dt.datetime(2024, 3, 1), ["Store", "SKU", "Qty"], [(1, ["S1", "7", "2"]), (2, ["S1", "8", "x"])]),
    (2, "b.json", dt.datetime(2024, 3, 2), ["Store"], [(1, ["S2"])]),
    (3, "c.xlsx", dt.datetime(2024, 3, 3), ["Qty", "Store"], [(1, ["4", "S3"])]),
    (4, "d.TXT", dt.datetime(2024, 3, 4), ["Units", "StoreName"], [(1, ["1", "S4"]), (2, ["1", "S4"])]),
]


def test_export_stream_survives_a_restart_after_every_file(spark, scratch):
    out = run_export_stream(spark, scratch, restart_after=set(range(len(EXPORT_FILES))))
    file_df = spark.createDataFrame(
        [(f[0], f[1], f[2], f[3]) for f in EXPORT_FILES],
        "file_id bigint, file_name string, received_at timestamp, header array<string>",
    )
    row_df = spark.createDataFrame(
        [(f[0], r, fields) for f in EXPORT_FILES for r, fields in f[4]],
        "file_id bigint, row_no int, fields array<string>",
    )
    assert_same(stream_exports.loaded_lines(spark, out), exports.load_exports(file_df, row_df))


def test_export_stream_loads_each_file_once(spark, scratch):
    # File and row contents are made up for the test.
    files = [
        (1, "a.csv", dt.datetime(2024, 3, 1), ["Store", "SKU", "Qty"], [(1, ["S1", "7", "2"]), (2, ["S1", "8", "x"])]),
        (2, "b.json", dt.datetime(2024, 3, 2), ["Store"], [(1, ["S2"])]),
        (3, "c.xlsx", dt.datetime(2024, 3, 3), ["Qty", "Store"], [(1, ["4", "S3"])]),
    ]
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    query = stream_exports.start_export_loading(spark, landing, out)
    for n, (fid, name, received, header, rows) in enumerate(files):
        data = [(fid, name, received, header, row_no, fields) for row_no, fields in rows]
        staged = os.path.join(scratch, f"staged{n}")
        spark.createDataFrame(data, stream_exports.LANDED_EXPORT_SCHEMA).coalesce(1).write.parquet(staged)
        for part in os.listdir(staged):
            if part.startswith("part-") and part.endswith(".parquet"):
                os.replace(os.path.join(staged, part), os.path.join(landing, f"{n}-{part}"))
        query.processAllAvailable()
        if n == 1:
            query.stop()
            query = stream_exports.start_export_loading(spark, landing, out)
    query.stop()
    file_df = spark.createDataFrame(
        [(f[0], f[1], f[2], f[3]) for f in files],
        "file_id bigint, file_name string, received_at timestamp, header array<string>",
    )
    row_df = spark.createDataFrame(
        [(f[0], r, fields) for f in files for r, fields in f[4]],
        "file_id bigint, row_no int, fields array<string>",
    )
    assert_same(stream_exports.loaded_lines(spark, out), exports.load_exports(file_df, row_df))
    assert [r.file_id for r in stream_exports.loaded_rejected_files(spark, out).collect()] == [2]

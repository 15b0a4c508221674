"""Result tables: exact write-and-reload round trips, reruns, and job row counts."""

from __future__ import annotations

import os

from tillscope.plans import jobs
from tillscope.plans.catalog import FOCAL_PATTERN
from tillscope.sources import results
from tillscope.sources.pos import read_lines
from tillscope.sources.results import CSV_READ_OPTIONS, read_result, write_table


def test_csv_round_trip_keeps_spaces_nulls_and_doubles(spark, scratch):
    rows = [
        ("North 01 ", "007", 0.1 + 0.2, None),
        ("  lead", None, 1e-7, 123456789.123456789),
        ("comma, and \"quote\"", "", -0.0, 1.0 / 3.0),
    ]
    df = spark.createDataFrame(rows, "Store_Name string, Sub_Department string, Section double, focal_avg_price double")
    assert write_table(df, scratch, "t") == 3
    back = spark.read.schema(df.schema).options(**CSV_READ_OPTIONS).csv(os.path.join(scratch, "t"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_missing_result_reloads_empty(spark, scratch):
    df = read_result(spark, scratch, "price_index")
    assert df.count() == 0
    assert df.columns[:3] == ["Store_Name", "Sub_Department", "Section"]


def test_run_all_kpis_writes_five_tables_and_reruns_cleanly(spark, scratch, data_root):
    lines = read_lines(spark, os.path.join(data_root, "sf0.001"))
    first = {r.table_name: r.row_count for r in jobs.run_all_kpis(spark, lines, scratch, FOCAL_PATTERN).collect()}
    assert set(first) == set(jobs.KPI_TABLES) and first["price_index_rollup"] == 1
    second = {r.table_name: r.row_count for r in jobs.run_all_kpis(spark, lines, scratch, FOCAL_PATTERN).collect()}
    assert first == second
    for name, count in second.items():
        assert read_result(spark, scratch, name).count() == count
    status = jobs.run_status(spark, scratch).collect()
    assert {r.state for r in status} == {"complete"}
    assert {r.table_name: r.row_count for r in status} == second


def test_profile_job_writes_the_profile_tables(spark, scratch, data_root):
    lines = read_lines(spark, os.path.join(data_root, "sf0.001"))
    written = {r.table_name: r.row_count for r in jobs.profile_job(spark, lines, scratch).collect()}
    assert set(written) == set(jobs.PROFILE_TABLES)
    assert written["profile_columns"] == 14 and written["profile_numeric"] == 4


def test_reload_matches_written_rows(spark, data_root):
    from tillscope.plans import catalog

    got = {r.table_name: (r.row_count, r.same_rows) for r in catalog.reload_result_tables(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert set(got) == set(jobs.KPI_TABLES)
    assert all(same for _, same in got.values()), got
    assert got["price_index_rollup"][0] == 1


def test_tables_are_compared_as_multisets_in_one_pass(spark):
    def table(*rows):
        return spark.createDataFrame(list(rows), "name string, value double")

    one = table(("a", 1.5), ("a", 1.5), (None, None))
    assert results.same_rows(one, table((None, None), ("a", 1.5), ("a", 1.5)))
    assert not results.same_rows(one, table((None, None), ("a", 1.5)))
    assert not results.same_rows(table(("a", 1.5), (None, None)), one)
    assert not results.same_rows(one, table((None, None), ("a", 1.5), ("a", 1.6)))

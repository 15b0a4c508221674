"""Approximate profiles stay within their stated bounds; plans stay native and pruned."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillscope.operators import profile
from tillscope.plans import catalog
from tillscope.schema import NUMERIC_COLUMNS
from tillscope.sources.pos import read_lines


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return read_lines(spark, os.path.join(data_root, "sf0.01"))


def test_approx_distinct_counts_within_five_percent(lines):
    exact = {r.column_name: r for r in profile.profile_columns(lines).collect()}
    approx = {r.column_name: r for r in profile.profile_columns_approx(lines).collect()}
    for name, e in exact.items():
        a = approx[name]
        assert (a.data_type, a.non_null, a.missing) == (e.data_type, e.non_null, e.missing)
        if e.distinct_values < 100:
            assert a.distinct_values == e.distinct_values, name
        else:
            assert abs(a.distinct_values - e.distinct_values) <= 0.05 * e.distinct_values, name


def test_approx_quantiles_within_rank_tolerance(lines):
    approx = {r.column_name: r for r in profile.profile_numeric_approx(lines).collect()}
    pdf = lines.select(*NUMERIC_COLUMNS).toPandas()
    for name in NUMERIC_COLUMNS:
        values = np.sort(pdf[name].dropna().to_numpy())
        n = len(values)
        for q, field in zip(profile.QUANTILES, profile.QUANTILE_NAMES):
            got = approx[name][field]
            assert got in set(values), (name, field)
            low = np.searchsorted(values, got, side="left")
            high = np.searchsorted(values, got, side="right") - 1
            target = q * (n - 1)
            assert low - 0.01 * n <= target <= high + 0.01 * n, (name, field)


def test_exact_quantiles_interpolate(lines):
    exact = {r.column_name: r for r in profile.profile_numeric(lines).collect()}
    pdf = lines.select(*NUMERIC_COLUMNS).toPandas()
    for name in NUMERIC_COLUMNS:
        values = pdf[name].dropna().to_numpy()
        for q, field in zip(profile.QUANTILES, profile.QUANTILE_NAMES):
            assert exact[name][field] == pytest.approx(np.quantile(values, q), rel=1e-12)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [
        "health_by_store",
        "health_by_supplier",
        "line_quality_flags",
        "promo_summary",
        "line_promo_flags",
        "price_index",
        "price_index_drilldown",
        "profile_numeric",
        "profile_top_values",
        "load_exports",
        "export_parse_report",
    ],
)
def test_reports_run_without_python(spark, data_root, report):
    df = getattr(catalog, report)(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_price_index_reads_only_needed_columns(spark, data_root):
    df = catalog.price_index(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    read_schemas = [part.split("ReadSchema: ")[1].split("\n")[0] for part in text.split("FileScan")[1:]]
    assert read_schemas
    for schema in read_schemas:
        fields = {f.split(":")[0] for f in schema[len("struct<"):].split(",")}
        assert not fields & {"Item_Barcode", "Description", "Category", "Department", "Date_Of_Sale"}


def test_store_filter_reaches_the_scan(spark, data_root):
    lines = read_lines(spark, os.path.join(data_root, "sf0.001"))
    text = lines.where(F.col("Store_Name") == "X").select("RRP")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Store_Name), EqualTo(Store_Name,X)]" in text


def test_distinct_counts_treat_signed_zero_as_one_value(spark):
    from tillscope.schema import SOURCE_COLUMNS
    from tillscope.sources.pos import normalise_lines

    schema = ", ".join(f"`{n}` {k}" for n, k in SOURCE_COLUMNS)
    base = ["S", "1", "B", "D", "C", "Dep", "Sub", "Sec", None, 1.0, 2.0, "Sup", None]
    rows = []
    for qty in (0.0, -0.0, 1.0, None):
        row = list(base)
        row[8] = qty
        rows.append(tuple(row))
    lines = normalise_lines(spark.createDataFrame(rows, schema))
    got = {r.column_name: r for r in profile.profile_columns(lines).collect()}
    assert got["Quantity"].distinct_values == 2 and got["Quantity"].missing == 1
    assert got["Store_Name"].distinct_values == 1 and got["Date_Of_Sale"].distinct_values == 0


def unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes of a physical plan text that have no partition columns."""
    found = []
    for line in plan.splitlines():
        if "Window [" not in line or "WindowGroupLimit" in line:
            continue
        groups = line.split("], [")[1:]
        if not groups:
            continue
        partition = groups[0].rstrip("]")
        if len(groups) == 1 and (" ASC " in line.split("], [")[-1] or " DESC " in line.split("], [")[-1]):
            found.append(line.strip())
        elif len(groups) >= 2 and partition == "":
            found.append(line.strip())
    return found


@pytest.mark.parametrize(
    "report",
    [
        "health_by_store",
        "health_by_supplier",
        "issue_rates_by_store",
        "line_quality_flags",
        "line_promo_flags",
        "promo_summary",
        "daily_pair_sales",
        "price_index",
        "profile_top_values",
    ],
)
def test_line_level_reports_have_no_unpartitioned_window(spark, data_root, report):
    df = getattr(catalog, report)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not unpartitioned_windows(plan)


def test_unpartitioned_window_detector(spark):
    from pyspark.sql import Window

    ranked = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(ranked._jdf.queryExecution().executedPlan().toString())


def test_numeric_profile_of_an_all_null_column(spark):
    from tillscope.schema import SOURCE_COLUMNS
    from tillscope.sources.pos import normalise_lines

    schema = ", ".join(f"`{n}` {k}" for n, k in SOURCE_COLUMNS)
    rows = [("S", "1", "B", "D", "C", "Dep", "Sub", "Sec", None, 1.0, 2.0, "Sup", None)] * 3
    lines = normalise_lines(spark.createDataFrame(rows, schema))
    got = {r.column_name: r for r in profile.profile_numeric(lines).collect()}
    quantity = got["Quantity"]
    assert quantity.min is None and quantity.p50 is None and quantity.std is None
    assert (quantity.zeros, quantity.negatives) == (0, 0)
    sales = got["Total_Sales"]
    assert (sales.min, sales.p05, sales.p95, sales.skewness) == (1.0, 1.0, 1.0, None)

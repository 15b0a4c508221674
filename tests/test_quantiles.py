"""Exact quantiles against NumPy, also where bounds have to be narrowed several times."""

from __future__ import annotations

import numpy as np
import pytest

from tillscope.functions.quantiles import exact_quantiles

SHARES = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]


@pytest.mark.parametrize("max_sorted", [1, 1_000_000])
def test_quantiles_match_numpy(spark, max_sorted):
    rng = np.random.default_rng(4)
    size = 30_000
    columns = {
        "spread": rng.normal(size=size) * 1e6,
        "ties": rng.integers(0, 3, size).astype(float),
        "halves": np.repeat([1.0, 2.0], size // 2),
        "skewed": rng.exponential(size=size) ** 6,
    }
    missing = rng.random(size) < 0.3
    rows = [(*(float(c[i]) for c in columns.values()), None if missing[i] else float(i), None) for i in range(size)]
    names = [*columns, "gaps", "nothing"]
    table = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))
    found = {r.column_name: r.quantiles for r in exact_quantiles(table, names, SHARES, max_sorted).collect()}
    columns["gaps"] = np.flatnonzero(~missing).astype(float)
    assert found.keys() == columns.keys()
    for name, values in columns.items():
        assert found[name] == pytest.approx(np.quantile(values, SHARES).tolist(), rel=1e-12), name


@pytest.mark.parametrize("values", [[], [None], [3.5], [2.0, 1.0], list(range(11)), [0.0, -0.0, 5.0, None]])
def test_short_columns(spark, values):
    table = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")
    found = [r.quantiles for r in exact_quantiles(table, ["v"], SHARES).collect()]
    present = [v for v in values if v is not None]
    assert found == ([pytest.approx(np.quantile(present, SHARES).tolist())] if present else [])

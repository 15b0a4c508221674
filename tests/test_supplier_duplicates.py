"""Duplicates per supplier, found with one shuffle of the keys."""

from __future__ import annotations

import datetime as dt

from tillscope.operators import health
from tillscope.sources.pos import normalise_lines

SCHEMA = (
    "Store_Name string, Item_Code string, Item_Barcode string, Description string, Category string, Department string, "
    "Sub_Department string, Section string, Quantity double, Total_Sales double, RRP double, Supplier string, Date_Of_Sale date"
)


def line(store, item, supplier, quantity=1.0):
    return (store, item, "b", "d", "c", "d", "s", "x", quantity, 2.0, 2.0, supplier, dt.date(2024, 3, 4))


def test_duplicates_across_suppliers_are_found_without_a_window_over_keys(spark):
    rows = [
        line("S1", "1", "A"), line("S1", "1", "B"),  # one key, two suppliers
        line("S1", "2", "A"), line("S1", "2", None),  # the copy has no supplier
        line("S1", "3", "A", -1.0), line("S2", "1", "A"), line("S2", "2", "C"), line("S2", "3", None),
    ]
    rates = health.issue_rates(normalise_lines(spark.createDataFrame(rows, SCHEMA)), "Supplier")
    assert "Window" not in rates._jdf.queryExecution().executedPlan().toString()
    found = {r.Supplier: (r.rows, r.dup_rate, r.neg_qty_rate) for r in rates.collect()}
    assert found == {"A": (4, 0.5, 0.25), "B": (1, 1.0, 0.0), "C": (1, 0.0, 0.0)}

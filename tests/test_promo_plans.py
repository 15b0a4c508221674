"""Planned promotions held against sales: rows worked out by hand."""

from __future__ import annotations

from datetime import date

from tillscope.operators import profile
from tillscope.operators.promo_plans import promo_plan_check, promo_summary_by_week

CALENDAR = "promo_id long, Store_Name string, Item_Code string, starts_on date, ends_on date, planned_discount double"


def march(day: int) -> date:
    return date(2024, 3, day)  # the 4th is a Monday


def plans(spark):
    rows = [
        (1, "A", "x", march(6), march(12), 0.2),
        (2, "A", "x", march(6), march(12), 0.2),
        (3, "A", "x", march(9), march(8), 0.2),
        (4, None, "x", march(6), march(12), 0.2),
        (5, "A", "y", march(6), None, None),
    ]
    return spark.createDataFrame(rows, CALENDAR)


def test_uplift_uses_whole_planned_weeks_once(spark):
    # The 3rd and the 18th lie outside the two planned weeks.
    sold = [(3, 90.0, False), (4, 2.0, False), (5, 4.0, False), (7, 6.0, True), (17, 12.0, True), (18, 90.0, True)]
    daily = spark.createDataFrame(
        [("A", "x", march(d), u, p) for d, u, p in sold] + [("A", "y", march(6), 1.0, False)],
        "Store_Name string, Item_Code string, Date_Of_Sale date, units double, promo boolean",
    )
    rows = promo_summary_by_week(daily, plans(spark)).collect()
    assert [tuple(r) for r in rows] == [("A", "x", 2, 3.0, 9.0, 2, 2, 2.0)]


def test_every_plan_keeps_its_row(spark):
    days = spark.createDataFrame(
        [("A", "x", march(6), True, 0.5, 2), ("A", "x", march(12), False, 0.1, 1), ("A", "x", march(13), True, 0.9, 1)],
        "Store_Name string, Item_Code string, Date_Of_Sale date, promo boolean, depth_sum double, depth_n long",
    )
    found = {r.promo_id: (r.sale_days, r.promo_days, r.actual_discount) for r in promo_plan_check(days, plans(spark)).collect()}
    ran = (2, 1, 0.6 / 3)
    assert found == {1: ran, 2: ran, 3: (0, 0, None), 4: (0, 0, None), 5: (0, 0, None)}


def test_alerts_at_their_thresholds(spark):
    columns = spark.createDataFrame(
        [("a", 1, 4, 0), ("b", 4, 4, 0), ("c", 2, 2, 2), ("d", 3, 4, 0), ("e", 0, 0, 4), ("f", 3, 4, 0)],
        "column_name string, distinct_values long, non_null long, missing long",
    )
    zeros = spark.createDataFrame([("d", 2), ("f", 1)], "column_name string, zeros long")
    assert {tuple(r) for r in profile.profile_alerts(columns, zeros).collect()} == {
        ("a", "constant", 1.0), ("b", "unique", 1.0), ("c", "missing", 0.5), ("d", "zeros", 0.5),
        ("e", "constant", 0.0), ("e", "missing", 1.0),
    }

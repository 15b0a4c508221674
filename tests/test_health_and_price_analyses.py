"""Health and price index analyses over a few rows, with results worked out by hand."""

from __future__ import annotations

from tillscope.operators import insights
from tillscope.schema import RATE_COLUMNS


def test_unreliable_limits_are_strict(spark):
    # Store, score, missing rate; all other rates are zero.
    rows = [("A", 70.0, 0.10), ("B", 69.0, 0.0), ("C", 90.0, 0.11), ("D", None, 0.0), (None, 69.0, 0.0)]
    rates = ", ".join(f"{r} double" for r in RATE_COLUMNS)
    health = spark.createDataFrame(
        [(s, score, rate, *[0.0] * (len(RATE_COLUMNS) - 1)) for s, score, rate in rows],
        f"Store_Name string, data_health_score double, {rates}",
    )
    flagged = [(r["rank"], r.Store_Name, r.unreliable) for r in insights.flag_unreliable(health).collect()]
    assert flagged == [(1, "B", True), (2, None, True), (3, "A", False), (4, "C", True), (5, "D", False)]
    assert tuple(insights.health_kpis(health).first()) == (69.5, 3)


def test_store_means_and_extremes(spark):
    index = spark.createDataFrame(
        [("A", 1.0), ("A", 2.0), ("A", None), ("B", 1.5), ("C", 0.5), (None, 0.1), ("D", None)],
        "Store_Name string, price_index double",
    )
    means = insights.store_mean_price_index(index)
    assert [tuple(r) for r in means.collect()] == [(1, "C", 0.5), (2, "A", 1.5), (3, "B", 1.5)]
    extremes = {tuple(r) for r in insights.price_index_extremes(means, n=1).collect()}
    assert extremes == {("lowest", 1, "C", 0.5), ("highest", 1, "A", 1.5)}

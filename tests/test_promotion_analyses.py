"""Promotion analyses over seven summary rows, with results worked out by hand."""

from __future__ import annotations

import pytest

from tillscope.operators import insights

# Store, item, uplift, coverage, depth, baseline price, promotion price.
ROWS = [
    ("A", "1", 0.40, 0.5, 0.15, 4.0, 3.0),
    ("B", "1", 0.40, 0.9, 0.15, 4.0, None),
    ("A", "2", 0.90, 0.5, 0.16, 9.0, 8.0),
    ("A", "3", 0.10, 0.9, 0.25, 2.0, 1.0),
    (None, "3", 0.10, 0.1, 0.25, 2.0, 1.0),
    ("A", "4", -0.5, None, 0.60, 2.0, 1.0),
    ("A", "5", None, 0.2, 0.70, None, 1.0),
]


@pytest.fixture(scope="module")
def summary(spark):
    return spark.createDataFrame(
        [(s, i, "d", "s", "sub", "sec", *numbers) for s, i, *numbers in ROWS],
        "Store_Name string, Item_Code string, Description string, Supplier string, Sub_Department string, Section string, "
        "promo_uplift_pct double, promo_coverage_sku double, avg_discount_depth_all double, "
        "baseline_avg_price double, promo_avg_price double",
    )


def ranked(table):
    return [(r["rank"], r.Store_Name, r.Item_Code) for r in table.orderBy("rank").collect()]


def test_thresholds_are_inclusive_and_unknown_numbers_fail(summary):
    assert ranked(insights.high_roi_promos(summary)) == [(1, "A", "1"), (2, "B", "1")]
    assert ranked(insights.over_discounted_skus(summary)) == [(1, "A", "4"), (2, "A", "3"), (3, None, "3")]


def test_unknown_uplift_counts_as_none_when_filled(summary):
    assert ranked(insights.over_discounted_skus(summary, fill_zero=True, n=2)) == [(1, "A", "5"), (2, "A", "4")]


def test_ties_go_by_key_or_coverage_and_unknown_comes_last(summary):
    assert ranked(insights.top_uplift(summary))[:3] == [(1, "A", "2"), (2, "A", "1"), (3, "B", "1")]
    assert ranked(insights.top_uplift(summary))[-1] == (7, "A", "5")
    assert ranked(insights.promo_leaderboard(summary, n=3)) == [(1, "A", "2"), (2, "B", "1"), (3, "A", "1")]
    assert ranked(insights.top_coverage(summary))[:2] == [(1, "A", "3"), (2, "B", "1")]
    assert ranked(insights.top_coverage(summary))[-1] == (7, "A", "4")


def test_points_and_prices_need_both_numbers(summary):
    assert insights.depth_vs_uplift(summary).count() == 6
    prices = insights.top_uplift_prices(summary, n=3).orderBy("rank").collect()
    assert [tuple(r) for r in prices] == [(1, "2", 9.0, 8.0), (2, "1", 4.0, 3.0)]

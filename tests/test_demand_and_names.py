"""Typing errors against all pairs; item ranges of any span; list prices written back; episodes worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from tillscope.operators import demand, item_range, list_prices, misspellings, promo_plans
from tillscope.plans import catalog


def one_error(a: str, b: str) -> bool:
    if re.sub("[^0-9]", "", a) != re.sub("[^0-9]", "", b):
        return False
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    if len(differ) == 1:
        return True
    return len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]


def test_misspelled_names_match_all_pairs(spark):
    rnd = random.Random(5)
    names = {"".join(rnd.choices("aé1\U0001f600b ", k=rnd.randint(1, 6))).strip() for _ in range(400)}
    names = sorted({re.sub(" +", " ", n) for n in names} - {""}) + ["long name " * 30 + "x", "long name " * 30 + "y"]
    rows = [(f" {n.upper()} ", None) for n in names for _ in range(rnd.randint(1, 3))] + [(None, "Tea"), ("  ", "Tae"), ("", "tae")]
    found = misspellings.misspelled_names(spark.createDataFrame(rows, "Supplier string, Description string")).collect()
    lines = {n: sum(r[0] == f" {n.upper()} " for r in rows) for n in names}
    expected = {("Description", "tea", "tae", 1, 2)}
    for i, a in enumerate(sorted(names)):
        for b in sorted(names)[i + 1 :]:
            if one_error(a, b):
                name, likely = (b, a) if lines[a] >= lines[b] else (a, b)
                expected.add(("Supplier", name, likely, lines[name], lines[likely]))
    assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected


def test_item_range_of_other_spans(spark, data_root):
    lines = catalog.load_pos_parquet(spark, f"{data_root}/sf0.001")
    sketches = item_range.daily_item_sketches(lines)
    for first, last in ((dt.date(2024, 3, 4), dt.date(2024, 5, 26)), (dt.date(2024, 4, 1), dt.date(2024, 4, 3))):
        span = lines.where(F.col("Date_Of_Sale").between(F.lit(first), F.lit(last)) & F.col("Store_Name").isNotNull())
        exact = {r.Store_Name: r.n for r in span.groupBy("Store_Name").agg(F.count_distinct("Item_Code").alias("n")).collect()}
        assert {r.Store_Name: r["items"] for r in item_range.distinct_items(sketches, first, last).collect()} == exact


def march(day: int) -> dt.date:
    return dt.date(2024, 3, day)


def test_only_missing_list_prices_are_filled(spark):
    rows = [
        (1, "A", "x", march(4), 5.0), (2, "A", "x", march(4), 4.0), (3, "A", "x", march(6), None), (4, "A", "x", march(6), 0.0),
        (5, "A", "x", march(3), None), (6, "A", "y", march(6), -1.0), (7, None, "x", march(6), None), (3, "A", "x", march(6), None),
        (8, "A", "x", march(7), 9.0),
    ]
    lines = spark.createDataFrame(rows, "line_id long, Store_Name string, Item_Code string, Date_Of_Sale date, RRP double")
    lacking = list_prices.lines_without_list_price(lines)
    found = sorted((r.line_id, r.known_on, r.list_price) for r in lacking.collect())
    known = (march(4), 4.0)
    assert found == [(3, *known), (3, *known), (4, *known), (5, None, None), (6, None, None), (7, None, None)]
    filled = list_prices.with_known_list_prices(lines, lacking).collect()
    prices = [(1, 5.0), (2, 4.0), (3, 4.0), (3, 4.0), (4, 4.0), (5, None), (6, -1.0), (7, None), (8, 9.0)]
    assert sorted((r.line_id, r.RRP) for r in filled) == prices


@pytest.mark.parametrize(("max_gap", "episodes"), [(7, [(1, 3, 2), (5, 5, 1), (13, 13, 1)]), (1, [(1, 1, 1), (3, 3, 1), (5, 5, 1), (13, 13, 1)])])
def test_episodes_end_with_a_day_without_promotion_or_a_long_gap(spark, max_gap, episodes):
    days = [(1, True), (3, True), (4, False), (5, True), (13, True), (14, False)]
    daily = spark.createDataFrame([("A", "x", march(d), 2.0, p) for d, p in days], "Store_Name string, Item_Code string, Date_Of_Sale date, units double, promo boolean")
    found = sorted((r.first_day, r.last_day, r.promo_days, r.units) for r in demand.promo_episodes(daily, max_gap).collect())
    assert found == [(march(a), march(b), n, 2.0 * n) for a, b, n in episodes]


def test_overlaps_of_long_plans_are_listed_once(spark):
    days = [(1, 1, 3), (2, 3, 4), (3, 4, 5), (4, -2000, 400), (5, -1990, 3000), (6, 9, 2)]
    start = dt.date(2024, 3, 1)
    rows = [(i, "A", "x", start + dt.timedelta(a), start + dt.timedelta(b)) for i, a, b in days]
    calendar = spark.createDataFrame(rows, "promo_id long, Store_Name string, Item_Code string, starts_on date, ends_on date")
    expected = {
        (a[0], b[0], min(a[2], b[2]) - max(a[1], b[1]) + 1)
        for a in days[:5] for b in days[:5] if a[0] < b[0] and min(a[2], b[2]) >= max(a[1], b[1])
    }
    found = promo_plans.overlapping_promo_plans(calendar).collect()
    assert len(found) == len(expected) and {(r.promo_id, r.other_promo_id, r.overlap_days) for r in found} == expected

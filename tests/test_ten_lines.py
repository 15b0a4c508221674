"""Exact answers on a ten-line table, and on single-change variants of it.

The lines are made up for the test. Two stores (A, B) sell three items; item
1 comes from the focal supplier "Acme Ltd", item 2 from "Peer Co", item 3 has
no supplier and no list price. Expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillscope.operators import health, pricing, promotions
from tillscope.schema import SOURCE_COLUMNS
from tillscope.sources.pos import normalise_lines

# store, item, supplier, day of January 2024, quantity, sales, list price
LINES = [
    ("A", "1", "Acme Ltd", 1, 2.0, 200.0, 100.0),
    ("A", "1", "Acme Ltd", 2, 4.0, 400.0, 100.0),
    ("A", "1", "Acme Ltd", 3, 6.0, 480.0, 100.0),
    ("A", "1", "Acme Ltd", 4, 3.0, 270.0, 100.0),
    ("A", "1", "Acme Ltd", 4, 3.0, 300.0, 100.0),
    ("B", "1", "Acme Ltd", 1, 5.0, 500.0, 100.0),
    ("B", "1", "Acme Ltd", 2, -1.0, -110.0, 110.0),
    ("A", "2", "Peer Co", 1, 10.0, 500.0, 50.0),
    ("B", "2", "Peer Co", 1, 1.0, 2.0, 50.0),
    ("B", "3", None, 1, 1.0, 40.0, None),
]
SCHEMA = ", ".join(f"`{n}` {k}" for n, k in SOURCE_COLUMNS)


def as_rows(lines):
    rows = []
    for store, item, supplier, day, qty, sales, rrp in lines:
        rows.append(
            (
                store, item, f"BC{item}", f"ITEM {item}", "FOOD", "PANTRY", "OILS", "COOKING",
                qty, sales, rrp, supplier, dt.date(2024, 1, day),
            )
        )
    return rows


def frame(spark, rows):
    return normalise_lines(spark.createDataFrame(rows, SCHEMA))


@pytest.fixture
def ten(spark):
    return frame(spark, as_rows(LINES))


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def approx(value, digits=4):
    return None if value is None else round(value, digits)


def test_health_by_store(ten):
    got = by_key(health.health_by_store(ten), "Store_Name")
    a, b = got["A"], got["B"]
    assert a["rows"] == 6 and b["rows"] == 4
    assert (a["missing_rate"], a["dup_rate"], a["neg_qty_rate"]) == (0.0, 0.3333, 0.0)
    assert (a["bad_rrp_rate"], a["extreme_price_rate"]) == (0.0, 0.0)
    assert (b["missing_rate"], b["dup_rate"], b["neg_qty_rate"]) == (0.5, 0.0, 0.25)
    assert (b["bad_rrp_rate"], b["extreme_price_rate"]) == (0.25, 0.25)
    assert a["avg_rrp_std"] == 0.0 and approx(b["avg_rrp_std"]) == 7.0711
    assert (a["score_consistency"], b["score_consistency"]) == (1.0, 0.0)
    assert (a["data_health_score"], b["data_health_score"]) == (90.0, 63.75)


def test_health_by_supplier(ten):
    got = by_key(health.health_by_supplier(ten), "Supplier")
    assert set(got) == {"Acme Ltd", "Peer Co"}
    acme, peer = got["Acme Ltd"], got["Peer Co"]
    assert acme["rows"] == 7 and peer["rows"] == 2
    assert (acme["missing_rate"], acme["dup_rate"], acme["neg_qty_rate"]) == (0.1429, 0.2857, 0.1429)
    assert approx(acme["avg_rrp_std"]) == 3.7796 and acme["score_consistency"] == 0.0
    assert acme["data_health_score"] == 68.5714
    assert peer["extreme_price_rate"] == 0.5 and peer["score_consistency"] == 1.0
    assert peer["data_health_score"] == 87.5


def test_promotions_per_pair(ten):
    days = promotions.day_totals(ten)
    uplift = promotions.pair_promo_uplift(promotions.daily_pair_sales(days))
    got = {(r.Store_Name, r.Item_Code): r for r in uplift.collect()}
    expected = {
        ("A", "1"): (3.0, 6.0, 2, 2, 1.0),
        ("A", "2"): (10.0, 0.0, 0, 1, None),
        ("B", "1"): (2.0, 0.0, 0, 2, None),
        ("B", "2"): (0.0, 1.0, 1, 0, None),
        ("B", "3"): (1.0, 0.0, 0, 1, None),
    }
    assert set(got) == set(expected)
    for pair, want in expected.items():
        r = got[pair]
        assert (
            r.baseline_units, r.promo_units, r.promo_days_count, r.baseline_days_count,
            r.promo_uplift_pct,
        ) == want, pair


def test_promotions_per_item(ten):
    summary = promotions.promo_summary(ten)
    got = {r.Item_Code: r for r in summary.collect()}
    one, two, three = got["1"], got["2"], got["3"]
    assert (one.promo_coverage_sku, one.avg_price_all, one.avg_rrp_all) == (0.5, 97.0, 102.5)
    assert approx(one.avg_discount_depth_all) == 0.03 and one.units_all == 22.0
    assert (one.baseline_avg_price, one.promo_avg_price) == (100.0, 87.5)
    assert (two.promo_coverage_sku, two.avg_price_all, two.avg_rrp_all) == (0.0, 26.0, 50.0)
    assert approx(two.avg_discount_depth_all) == 0.48 and two.units_all == 11.0
    assert (two.baseline_avg_price, two.promo_avg_price) == (50.0, 2.0)
    assert (three.promo_coverage_sku, three.avg_price_all, three.avg_rrp_all) == (0.0, 40.0, None)
    assert three.avg_discount_depth_all is None and three.units_all == 1.0
    assert (three.baseline_avg_price, three.promo_avg_price) == (40.0, None)
    assert summary.count() == 5


def test_price_index(ten):
    index = pricing.price_index(ten, "acme")
    got = by_key(index, "Store_Name")
    a, b = got["A"], got["B"]
    assert (a["focal_avg_price"], a["focal_units"], a["peer_avg_price"], a["peer_units"]) == (
        94.0, 18.0, 50.0, 10.0,
    )
    assert a["price_index"] == 1.88
    assert (b["focal_avg_price"], b["focal_units"], b["peer_avg_price"], b["peer_units"]) == (
        100.0, 4.0, 2.0, 1.0,
    )
    assert b["price_index"] == 50.0
    rollup = pricing.price_index_rollup(index).first()
    assert approx(rollup.focal_avg_price_rollup) == 95.0909
    assert approx(rollup.peer_avg_price_rollup) == 45.6364
    assert approx(rollup.price_index_rollup) == 2.0837


def test_fallback_duplicate_key(spark):
    changed = [list(line) for line in LINES]
    changed[9][1] = None
    rows = [list(r) for r in as_rows([tuple(line) for line in changed])]
    for r in rows:
        r[2], r[3] = "BC", "SAME ITEM"
    flags = health.line_quality_flags(
        frame(spark, [tuple(r) for r in rows]).withColumn("n", F.monotonically_increasing_id()),
        ("n",),
    )
    rows_by_id = sorted(flags.collect(), key=lambda r: r.n)
    duplicates = [i + 1 for i, r in enumerate(rows_by_id) if r.dup_key]
    assert duplicates == [1, 4, 5, 6, 8, 9, 10]
    assert {r.key_mode for r in rows_by_id} == {"barcode_description"}
    mode = health.duplicate_key_mode(frame(spark, [tuple(r) for r in rows])).first()
    assert (mode.key_mode, mode.null_key_lines, mode.duplicate_lines) == ("barcode_description", 1, 7)


def test_single_store_has_full_consistency(spark):
    only_a = [line for line in LINES if line[0] == "A"]
    got = health.health_by_store(frame(spark, as_rows(only_a))).first()
    assert got.score_consistency == 1.0


def test_equal_dispersion_gives_null_consistency(spark):
    changed = list(LINES)
    changed[6] = ("B", "1", "Acme Ltd", 2, -1.0, -110.0, 100.0)
    got = by_key(health.health_by_store(frame(spark, as_rows(changed))), "Store_Name")
    for store in ("A", "B"):
        assert got[store]["score_consistency"] is None
        assert got[store]["data_health_score"] is None


def test_supplier_without_dispersion_gets_null_score(spark):
    changed = list(LINES)
    changed[9] = ("B", "3", "Other Co", 1, 1.0, 40.0, None)
    got = by_key(health.health_by_supplier(frame(spark, as_rows(changed))), "Supplier")
    assert got["Other Co"]["score_consistency"] is None
    assert got["Other Co"]["data_health_score"] is None


def test_unpriced_peer_nulls_the_peer_side(spark):
    changed = LINES + [("A", "4", "Third Co", 2, -1.0, -30.0, 30.0)]
    got = by_key(pricing.price_index(frame(spark, as_rows(changed)), "acme"), "Store_Name")
    assert got["A"]["peer_avg_price"] is None and got["A"]["price_index"] is None
    assert got["A"]["peer_units"] == 9.0


def test_conflicting_description_fans_out(spark):
    rows = as_rows(LINES)
    changed = list(rows[5])
    changed[3] = "ITEM 1 LARGE"
    rows[5] = tuple(changed)
    assert promotions.promo_summary(frame(spark, rows)).count() == 7


def test_zero_list_price_is_bad_and_extreme(spark):
    changed = list(LINES)
    changed[7] = ("A", "2", "Peer Co", 1, 10.0, 500.0, 0.0)
    lines = frame(spark, as_rows(changed))
    flags = health.with_value_flags(lines).where("Item_Code = '2' AND Store_Name = 'A'").first()
    assert flags.bad_rrp and flags.extreme_price
    pairs = promotions.pair_totals(promotions.day_totals(lines))
    depth = promotions.line_promo_flags(lines, pairs, ("Item_Code", "Store_Name"))
    row = depth.where("Item_Code = '2' AND Store_Name = 'A'").first()
    assert row.discount_depth is None


def test_missing_quantity_counts_as_zero_units(spark):
    changed = list(LINES)
    changed[7] = ("A", "2", "Peer Co", 1, None, 500.0, 50.0)
    days = promotions.day_totals(frame(spark, as_rows(changed)))
    uplift = promotions.pair_promo_uplift(promotions.daily_pair_sales(days))
    row = uplift.where("Store_Name = 'A' AND Item_Code = '2'").first()
    assert row.baseline_units == 0.0


def test_pattern_matching_nothing_gives_null_focal_side(ten):
    index = pricing.price_index(ten, "no such supplier")
    for r in index.collect():
        assert r.focal_avg_price is None and r.focal_units is None and r.price_index is None
    rollup = pricing.price_index_rollup(index).first()
    assert rollup.focal_avg_price_rollup is None and rollup.price_index_rollup is None

"""Properties that must hold on any line table, checked on the smallest table set."""

from __future__ import annotations

import os

import pytest
from compare import compare_frames
from pyspark.sql import functions as F

from tillscope.operators import health, insights, pricing, promotions
from tillscope.plans import jobs
from tillscope.schema import RATE_COLUMNS
from tillscope.sources.pos import read_lines


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return read_lines(spark, os.path.join(data_root, "sf0.001"), keep=("line_id",))


def same(a, b, rel=1e-9):
    problems = compare_frames(a.toPandas(), b.toPandas(), rel=rel)
    assert not problems, "\n".join(problems)


def test_results_ignore_row_order_and_partitioning(lines):
    shuffled = lines.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(5))
    same(health.health_by_store(shuffled), health.health_by_store(lines))
    same(health.health_by_supplier(shuffled), health.health_by_supplier(lines))
    same(promotions.promo_summary(shuffled), promotions.promo_summary(lines))
    same(pricing.price_index(shuffled, "corvane"), pricing.price_index(lines, "corvane"))


def test_doubling_sales_and_list_prices_changes_no_flag_uplift_or_index(lines):
    doubled = lines.withColumn("Total_Sales", F.col("Total_Sales") * 2).withColumn(
        "RRP", F.col("RRP") * 2
    ).withColumn("realised_unit_price", F.col("realised_unit_price") * 2)
    flags = ["missing_any", "neg_qty", "bad_rrp", "extreme_price", "dup_key"]
    same(
        health.line_quality_flags(doubled, ("line_id",)).select("line_id", *flags),
        health.line_quality_flags(lines, ("line_id",)).select("line_id", *flags),
    )
    keys = ["Store_Name", "Item_Code"]
    uplift = ["baseline_units", "promo_units", "promo_days_count", "baseline_days_count", "promo_uplift_pct"]
    same(
        promotions.promo_summary(doubled).select(*keys, *uplift).distinct(),
        promotions.promo_summary(lines).select(*keys, *uplift).distinct(),
        rel=0,
    )
    cell = ["Store_Name", "Sub_Department", "Section", "price_index"]
    same(
        pricing.price_index(doubled, "corvane").select(*cell),
        pricing.price_index(lines, "corvane").select(*cell),
    )


def test_promo_and_baseline_days_add_up_to_sale_days(lines):
    days = promotions.day_totals(lines)
    uplift = promotions.pair_promo_uplift(promotions.daily_pair_sales(days))
    counts = promotions.promo_days_by_pair(promotions.pair_totals(days))
    joined = uplift.join(counts, ["Store_Name", "Item_Code"], "full")
    bad = joined.where(
        F.col("promo_days").isNull()
        | F.col("promo_days_count").isNull()
        | (F.col("promo_days_count") + F.col("baseline_days_count") != F.col("sale_days"))
        | (F.col("promo_days_count") != F.col("promo_days"))
    )
    assert bad.count() == 0


def test_rates_are_shares(lines):
    for by in ("Store_Name", "Supplier"):
        rates = health.issue_rates(lines, by)
        for rate in RATE_COLUMNS:
            assert rates.where((F.col(rate) < 0) | (F.col(rate) > 1) | F.col(rate).isNull()).count() == 0


def test_fill_zero_reading_keeps_every_row(lines):
    summary = promotions.promo_summary(lines)
    dashboard = insights.depth_vs_uplift(summary).count()
    notebook = insights.depth_vs_uplift(summary, fill_zero=True).count()
    assert notebook == summary.count() >= dashboard


def test_run_stages(spark, lines, scratch):
    written = jobs.run_stages(spark, lines, scratch, ["all"], focal_pattern="corvane")
    assert {r.table_name for r in written.collect()} == set(jobs.KPI_TABLES)
    with pytest.raises(ValueError):
        jobs.run_stages(spark, lines, scratch, ["pricing"])
    with pytest.raises(ValueError):
        jobs.run_stages(spark, lines, scratch, ["forecast"])

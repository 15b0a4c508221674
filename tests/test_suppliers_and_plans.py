"""Reports per supplier against the price index of one focal supplier; forecasts against what was sold."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from conftest import table_folders
from pyspark.sql import functions as F

from tillscope.operators import pricing, promo_plans
from tillscope.plans import catalog, jobs


@pytest.mark.parametrize("folder", table_folders(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_each_supplier_equals_the_index_with_it_as_focal_supplier(spark, folder, scratch):
    lines = catalog.load_pos_parquet(spark, folder)
    rows = jobs.supplier_reports(spark, lines, scratch).collect()
    scores = {r.Supplier: r.data_health_score for r in catalog.health_by_supplier(spark, folder).collect()}
    assert {r.Supplier: r.data_health_score for r in rows} == scores and len(rows) == len(scores)
    assert len(glob.glob(f"{scratch}/reports/supplier_folder=*")) == len(rows)
    for row in sorted(rows, key=lambda r: r.Supplier)[:: max(len(rows) // 4, 1)]:
        alone = lines.withColumn("Supplier", F.when(F.col("Supplier") == row.Supplier, "focal").otherwise(F.concat(F.lit("other "), "Supplier")))
        index = pricing.price_index(alone, "^focal$")
        expected = tuple(pricing.price_index_rollup(index).first())
        assert tuple(row)[4:] == pytest.approx(expected, rel=1e-9), row.Supplier
        assert row.index_rows == index.where("focal_units is not null").count()


def test_supplier_folders_are_replaced_and_never_shared(spark, data_root, scratch):
    lines = catalog.load_pos_parquet(spark, f"{data_root}/sf0.001").limit(30)
    # Made-up names with characters that folders can't have, and two that only differ in case.
    names = F.array(*map(F.lit, ["a/b", "A/B", "", "../x", "ü:*?", "n" * 300]))
    named = lines.withColumn("Supplier", names[F.pmod(F.xxhash64("Item_Code", "Date_Of_Sale"), F.lit(6)).cast("int")])
    for table in (lines, named):
        count = jobs.supplier_reports(spark, table, scratch).count()
        assert len(glob.glob(f"{scratch}/reports/supplier_folder=*")) == count
        assert len(glob.glob(f"{scratch}/reports/supplier_folder=*/table=data_quality_supplier")) == count


def test_forecast_beats_the_usual_units(spark, data_root):
    folder = f"{data_root}/sf0.01"
    last = catalog.load_pos_parquet(spark, folder).agg(F.max("Date_Of_Sale")).first()[0]
    calendar = spark.read.parquet(f"{folder}/promo_calendar.parquet").where(F.col("ends_on") <= F.lit(last)).select("promo_id", "starts_on", "ends_on")
    daily = catalog.daily_pair_sales(spark, folder)
    plans = catalog.planned_promo_demand(spark, folder).join(calendar, "promo_id")
    sold = plans.join(daily, ["Store_Name", "Item_Code"]).where(F.col("Date_Of_Sale").between(F.col("starts_on"), F.col("ends_on")))
    sold = sold.groupBy("promo_id").agg(F.sum("units").alias("sold"))
    rows = plans.join(sold, "promo_id", "left").na.fill(0.0, ["sold"]).collect()
    assert len(rows) >= 100 and all(r.expected_units >= 0 for r in rows)
    errors = [sum((getattr(r, c) - r.sold) ** 2 for r in rows) for c in ("expected_units", "usual_units")]
    assert errors[0] < errors[1]


def test_forecast_worked_out_by_hand(spark):
    def may(day: int) -> dt.date:
        return dt.date(2024, 5, day)

    sold = [("A", "x", may(1), 2.0), ("A", "x", may(3), 6.0), ("A", "x", may(11), 100.0)]
    daily = spark.createDataFrame(sold, "Store_Name string, Item_Code string, Date_Of_Sale date, units double")
    plans = [(1, "A", "x", may(3), may(4)), (2, "A", "x", may(11), may(15)), (3, "A", "y", may(12), may(12)), (4, "A", "x", may(12), may(11))]
    calendar = spark.createDataFrame(plans, "promo_id long, Store_Name string, Item_Code string, starts_on date, ends_on date")
    start = spark.createDataFrame([(may(1),)], "first date")
    found = promo_plans.planned_promo_demand(daily, start, calendar, may(11)).collect()
    # The past plan sold 6 in two days, other days 2 in eight, so 0.5 was usual; ten such plans count as unchanged.
    factor = (0.5 * 6 + 10 * 0.25) / (0.25 + 10 * 0.25)
    assert {r.promo_id: tuple(r)[3:] for r in found} == {2: (5, 4.0, pytest.approx(4.0 * factor)), 3: (1, 0.0, 0.0)}
    nothing = promo_plans.planned_promo_demand(daily.limit(0), start, calendar, may(11)).collect()
    assert {r.expected_units for r in nothing} == {0.0}

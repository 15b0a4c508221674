"""Weekly health against the health tables over lines of one week, and by weeks apart."""

from __future__ import annotations

from datetime import date

from compare import compare_frames
from conftest import table_folders
from pyspark.sql import functions as F

from tillscope.operators import health
from tillscope.sources.pos import read_lines


def test_one_week_equals_the_overall_tables(spark):
    lines = read_lines(spark, table_folders()[0]).withColumn("Date_Of_Sale", F.lit(date(2024, 3, 6)))
    found = health.health_by_week(lines)
    assert {r.week_start for r in found.select("week_start").distinct().collect()} == {date(2024, 3, 4)}
    for entity, name, table in (
        ("store", "Store_Name", health.health_by_store(lines)),
        ("supplier", "Supplier", health.health_by_supplier(lines)),
    ):
        own = found.where(F.col("entity") == entity).drop("entity", "week_start").withColumnRenamed("name", name)
        assert not compare_frames(own.toPandas(), table.toPandas())


def test_rows_of_a_name_add_up_to_its_dated_lines(spark):
    lines = read_lines(spark, table_folders()[0])
    found = health.health_by_week(lines).where("entity = 'supplier'").groupBy("name").agg(F.sum("rows")).collect()
    dated = lines.where("Supplier is not null and Date_Of_Sale is not null").groupBy("Supplier").count().collect()
    assert {tuple(r) for r in found} == {tuple(r) for r in dated}

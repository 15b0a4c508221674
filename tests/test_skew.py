"""Reports stay exact when one key holds a third of all lines.

The test builds its own table from the smallest line table: one line is
repeated until its copies are a third of all rows (a hot duplicate key, pair
and store), and a second store's lines are copied under a new store name.
"""

from __future__ import annotations

import os

import pytest
from compare import compare_frames, duckdb_result
from pyspark.sql import functions as F

from tillscope.operators import health_sql, pricing_sql, promotions_sql
from tillscope.plans import catalog

CHECKS = {
    "line_quality_flags": health_sql.LINE_QUALITY_FLAGS_SQL,
    "duplicate_key_mode": health_sql.DUPLICATE_KEY_MODE_SQL,
    "health_by_store": health_sql.HEALTH_BY_STORE_SQL,
    "health_by_supplier": health_sql.HEALTH_BY_SUPPLIER_SQL,
    "promo_summary": promotions_sql.PROMO_SUMMARY_SQL,
    "line_promo_flags": promotions_sql.LINE_PROMO_FLAGS_SQL,
    "price_index": pricing_sql.PRICE_INDEX_SQL,
}


@pytest.fixture(scope="module")
def skewed_dir(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "pos_lines.parquet"))
    total = lines.count()
    hot = lines.where(F.col("Store_Name").isNotNull() & F.col("Item_Code").isNotNull()).limit(1)
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(total // 2))).alias("_copy")).drop(
        "_copy"
    )
    renamed = lines.where(F.col("Store_Name").isNotNull()).withColumn(
        "Store_Name", F.concat(F.col("Store_Name"), F.lit(" NEW"))
    )
    skewed = lines.unionByName(copies).unionByName(renamed)
    skewed.repartition(5).write.parquet(os.path.join(folder, "pos_lines.parquet"))
    return folder


@pytest.mark.parametrize("report", sorted(CHECKS))
def test_skewed_table_matches_reference(spark, skewed_dir, report):
    actual = getattr(catalog, report)(spark, skewed_dir).toPandas()
    expected = duckdb_result(CHECKS[report], skewed_dir)
    problems = compare_frames(actual, expected)
    assert not problems, "\n".join(problems)

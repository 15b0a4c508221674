"""Per-key values attached with hot keys split agree with a plain join, and spread hot rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillscope.functions.skew import attach_key_values


def build_rows(spark):
    # Made-up rows: key "hot" holds a third of them; some keys are missing.
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            key = ("hot", "x")
        elif i % 97 == 0:
            key = (None, "x")
        else:
            key = (f"k{i % 40}", None if i % 11 == 0 else "y")
        rows.append((i, *key))
    return spark.createDataFrame(rows, "id long, a string, b string").repartition(6)


def test_matches_plain_join_null_safe(spark):
    rows = build_rows(spark)
    per_key = rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    got = attach_key_values(rows, per_key, ["a", "b"], "n", ["n"], min_hot_rows=50, max_hot_keys=5)
    expected = rows.alias("r").join(
        per_key.alias("p"),
        F.col("r.a").eqNullSafe(F.col("p.a")) & F.col("r.b").eqNullSafe(F.col("p.b")),
        "left",
    ).select("r.id", "p.n")
    assert sorted(map(tuple, got.select("id", "n").collect())) == sorted(
        map(tuple, expected.collect())
    )


def test_matches_plain_join_without_null_keys(spark):
    rows = build_rows(spark)
    per_key = rows.where("a IS NOT NULL AND b IS NOT NULL").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n")
    )
    got = attach_key_values(rows, per_key, ["a", "b"], "n", ["n"], null_safe=False, min_hot_rows=50)
    expected = rows.join(per_key, ["a", "b"], "left").select("id", "n")
    assert sorted(map(tuple, got.select("id", "n").collect())) == sorted(
        map(tuple, expected.collect())
    )


def most_hot_rows_in_a_task(spark, min_hot_rows: int) -> int:
    rows = build_rows(spark)
    per_key = rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got = attach_key_values(rows, per_key, ["a", "b"], "n", ["n"], min_hot_rows=min_hot_rows)
        hot = got.where((F.col("a") == "hot") & (F.col("n") == 1000))
        return hot.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def test_hot_rows_stay_where_they_were_read(spark):
    assert most_hot_rows_in_a_task(spark, min_hot_rows=50) < 400
    # Without splitting, the shuffle brings all of them together.
    assert most_hot_rows_in_a_task(spark, min_hot_rows=10_000) == 1000

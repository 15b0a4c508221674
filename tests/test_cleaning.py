"""Cleaned lines: spellings worked out by hand, and a second run that changes nothing."""

from __future__ import annotations

from tillscope.operators import cleaning
from tillscope.operators.cleaning import NAME_COLUMNS, distinct_lines, spelling_corrections, unify_spellings


def cleaned(lines):
    lines = distinct_lines(lines)
    return unify_spellings(lines, spelling_corrections(lines))


def test_most_common_spelling_wins_and_copies_do_not_count(spark):
    stores = [(1, "north  End"), (1, "north  End"), (1, "north  End"), (2, "North End"), (3, "North End "), (4, "North End"),
              (5, "ÉTÉ"), (6, "été"), (7, None), (8, ""), (9, " ")]
    rows = [(i, store, *["x"] * (len(NAME_COLUMNS) - 1)) for i, store in stores]
    lines = spark.createDataFrame(rows, "line_id long, " + ", ".join(f"{c} string" for c in NAME_COLUMNS))
    once = cleaned(lines)
    found = {r.line_id: r.Store_Name for r in once.collect()}
    assert found == {1: "North End", 2: "North End", 3: "North End", 4: "North End", 5: "ÉTÉ", 6: "ÉTÉ", 7: None, 8: "", 9: ""}
    assert sorted(cleaned(once).collect()) == sorted(once.collect())


def test_lines_are_not_shuffled_to_replace_spellings(spark, monkeypatch):
    rows = [(i, "north end" if i == 1 else "North End", *["x"] * (len(NAME_COLUMNS) - 1)) for i in range(1, 5)]
    lines = spark.createDataFrame(rows, "line_id long, " + ", ".join(f"{c} string" for c in NAME_COLUMNS))
    corrections = spark.createDataFrame([("Store_Name", "north end", "North End")], "column_name string, value string, spelling string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = unify_spellings(lines, corrections)
        assert "hashpartitioning" not in few._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(cleaning, "MAX_BROADCAST_CORRECTIONS", 0)
        many = unify_spellings(lines, corrections)
        assert "hashpartitioning" in many._jdf.queryExecution().executedPlan().toString()
        assert sorted(few.collect()) == sorted(many.collect()) == [(i, "North End", *["x"] * (len(NAME_COLUMNS) - 1)) for i in range(1, 5)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

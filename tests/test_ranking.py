"""Top-n and full rankings against a brute-force sort."""

from __future__ import annotations

import random

from tillscope.functions.ranking import asc, desc, rank_all, top_n


def rows(n, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        score = None if rnd.random() < 0.1 else float(rnd.randint(0, 20))
        out.append((f"k{i:04d}", score))
    return out


def brute(data, descending):
    present = sorted((r for r in data if r[1] is not None), key=lambda r: ((-r[1] if descending else r[1]), r[0]))
    missing = sorted((r for r in data if r[1] is None), key=lambda r: r[0])
    return present + missing


def test_rank_all_matches_sort_over_many_partitions(spark):
    data = rows(500)
    df = spark.createDataFrame(data, "k string, score double").repartition(13)
    for descending in (False, True):
        order = [desc("score") if descending else asc("score"), asc("k")]
        got = [(r.k, r.score, r.rank) for r in rank_all(df, order).collect()]
        want = [(k, s, i + 1) for i, (k, s) in enumerate(brute(data, descending))]
        assert sorted(got, key=lambda r: r[2]) == want


def test_top_n_matches_sort(spark):
    data = rows(300, seed=3)
    df = spark.createDataFrame(data, "k string, score double").repartition(7)
    got = [(r.rank, r.k, r.score) for r in top_n(df, [desc("score"), asc("k")], 25).collect()]
    want = [(i + 1, k, s) for i, (k, s) in enumerate(brute(data, True)[:25])]
    assert got == want


def test_rank_all_of_empty_frame(spark):
    df = spark.createDataFrame([], "k string, score double")
    assert rank_all(df, [asc("score"), asc("k")]).count() == 0

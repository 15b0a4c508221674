"""Periodic runs against all periods tried in turn."""

from __future__ import annotations

import numpy as np

from tillscope.llm import periodic


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        here = 0
        while here < len(words) - q:
            end = here
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end > here and end + q - here >= max(6, 4 * q):
                found.setdefault((here, end + q), q)
            here = max(end, here + 1)
    return sorted((start, end - start, q) for (start, end), q in found.items())


def test_runs_of_short_sequences():
    rng = np.random.default_rng(3)
    for case in range(1500):
        words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 90))
        if case % 3 == 0 and len(words) > 10:
            start, period = rng.integers(0, len(words)), rng.integers(1, len(words) // 4 + 1)
            words[start:] = np.resize(words[start : start + period], len(words) - start)
        # Large numbers need more than one prime.
        assert periodic.find_runs(words * (1 if case % 2 else 999_999)) == plain_runs(words.tolist())


def test_long_periods_and_runs_inside_runs():
    assert periodic.find_runs(np.tile(np.arange(30_000), 5)) == [(0, 150_000, 30_000)]
    nested = np.array(([0] * 300 + [1]) * 5)
    assert periodic.find_runs(nested) == plain_runs(nested.tolist())


def test_texts_keep_one_period_of_each_run(spark):
    song = "la la la la la la la  and so\ton " + "one two three " * 5 + "end"
    texts = [None, "", " \n ", "one two", song, song, "x " * 50_000]
    docs = spark.createDataFrame([(i or None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = periodic.periodic_runs(docs).collect()
    assert [r.text for r in rows] == texts
    empty = ([], "")
    of_song = ([(0, 7, 1), (9, 15, 3)], "la and so on one two three end")
    found = [([tuple(run) for run in r._runs], r.collapsed) for r in rows]
    assert found == [empty, empty, empty, ([], "one two"), of_song, of_song, ([(0, 50_000, 1)], "x")]
    assert periodic.periodic_runs(docs.limit(0)).count() == 0

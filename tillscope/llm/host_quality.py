"""Quality rules per document, and verdicts on whole hosts.

Every document is measured against simple rules. Failures are then counted per
host (the site or source a document came from): documents that are too short,
repeat themselves, repeat lines or are full of symbols, and documents that fail
any of these. Each rate is shrunk towards the rate of all hosts with a beta
prior fitted to the hosts themselves, so that a host with three documents is
not judged on three documents. Where most documents fail a rule, those that
pass go too.

Everything is a Spark expression; no Python runs on the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import Scratch, free_name

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
# These two count against the host only.
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 30
SYMBOLS = "#*$%&|<>"
# A host goes when its shrunk failure rate is above this: more of it fails than passes.
MAX_HOST_RATE = 0.5
# Hot hosts are joined in this many parts.
HOST_PARTS = 16
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(hashes: Column) -> Column:
    """Number of words inside windows whose hash occurs more than once in ``hashes``.

    Equal windows become neighbours when sorted; their positions, in order,
    each cover the words up to the next such position, at most a whole window.
    """
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    before = F.concat(F.array(F.lit(None).cast("bigint")), F.transform(placed, lambda p: p["h"]))
    after = F.concat(F.slice(F.transform(placed, lambda p: p["h"]), 2, F.size(hashes)), F.array(F.lit(None).cast("bigint")))
    neighbours = F.arrays_zip(placed.alias("p"), F.slice(before, 1, F.size(hashes)).alias("b"), after.alias("a"))
    twice = F.filter(neighbours, lambda n: (n["p"]["h"] == n["b"]) | (n["p"]["h"] == n["a"]))
    positions = F.array_sort(F.transform(twice, lambda n: n["p"]["i"]))
    gaps = F.zip_with(
        positions,
        F.slice(positions, 2, F.size(hashes)),
        lambda here, following: F.least(F.coalesce(following - here, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)


def measure(docs: DataFrame, name: str = "measured") -> DataFrame:
    """``docs`` with a struct column ``name`` holding each document's rule inputs and base verdict.

    Fields: n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in
    eight-word windows found at least twice), n_lines (lines with a word) and base_failed. Null and empty
    texts have no words and fail.
    """
    text, words, hashes, lines = (free_name(docs, n) for n in ("plain_text", "words", "windows", "lines"))
    spaced = F.translate(F.col(text), WHITE_SPACE, " " * len(WHITE_SPACE))
    split = docs.withColumn(text, F.coalesce("text", F.lit(""))).withColumn(
        words, F.array_remove(F.split(spaced, " "), "")
    )
    # Hash every word once, then every run of eight hashes.
    word_hashes = F.transform(F.col(words), lambda w: F.xxhash64(w))
    shifted = [F.slice(F.col(hashes), k + 1, F.greatest(F.size(hashes) - WINDOW_WORDS + 1, F.lit(0))) for k in range(WINDOW_WORDS)]
    split = split.withColumn(hashes, word_hashes).withColumn(
        hashes, F.transform(F.arrays_zip(*shifted), lambda w: F.xxhash64(w))
    )
    has_word = F.filter(F.split(F.col(text), "\n"), lambda line: F.length(_without(line, WHITE_SPACE)) > 0)
    split = split.withColumn(lines, has_word)
    n_words = F.size(words).cast("bigint")
    repeated = F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), _repeated_words(F.col(hashes))
    ).otherwise(F.lit(0).cast("bigint"))
    fields = F.struct(
        n_words.alias("n_words"),
        F.length(_without(F.col(text), WHITE_SPACE)).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(_without(F.col(text), SYMBOLS))).cast("bigint").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        F.size(lines).cast("bigint").alias("n_lines"),
    )
    measured = split.select(*[docs[c] for c in docs.columns], fields.alias(name))
    failed = (F.col(f"{name}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{name}.n_repeat_words") > MAX_REPEAT_PERCENT * F.col(f"{name}.n_words")
    )
    return measured.withColumn(name, F.col(name).withField("base_failed", failed))


def host_verdicts(measured: DataFrame, host: str, name: str = "measured") -> DataFrame:
    """One row per host of a measured table: host, n_docs, a rate for each rule, any_rate and host_failed.

    The rates are posterior means under a beta prior whose mean and spread are
    those of the hosts' own rates. A host fails if any_rate is above
    ``MAX_HOST_RATE``. Documents without a host share the host null.
    """
    m = {c: F.col(f"{name}.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "base_failed")}
    short = m["n_words"] < MIN_WORDS
    rules = {
        "short": short,
        "repeated": m["base_failed"] & ~short,
        "symbols": 100 * m["n_symbols"] > MAX_SYMBOL_PERCENT * m["word_chars"],
        "dup_lines": 100 * m["n_dup_lines"] > MAX_DUP_LINE_PERCENT * m["n_lines"],
    }
    rules["any"] = reduce(Column.__or__, list(rules.values()))
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), *[F.count_if(rule).alias(rule_name) for rule_name, rule in rules.items()]
    )
    moments = hosts.agg(
        *[
            F.struct(
                (F.sum(r) / F.sum("n_docs")).alias("mean"),
                F.var_pop(F.col(r) / F.col("n_docs")).alias("spread"),
            ).alias(f"{r}_prior")
            for r in rules
        ]
    )
    judged = hosts.join(F.broadcast(moments))
    rates = {}
    for r in rules:
        mean, spread = F.col(f"{r}_prior.mean"), F.col(f"{r}_prior.spread")
        # Method of moments; hosts that all agree are trusted as much as a hundred documents.
        weight = F.when(spread > 0, F.greatest(mean * (1 - mean) / spread - 1, F.lit(1.0))).otherwise(F.lit(100.0))
        rates[r] = (F.col(r) + mean * weight) / (F.col("n_docs") + weight)
    failed = rates["any"] > MAX_HOST_RATE
    return judged.select(
        "host", "n_docs", *[rate.alias(f"{r}_rate") for r, rate in rates.items()], failed.alias("host_failed")
    )


def judge(measured: DataFrame, host: str, name: str = "measured") -> DataFrame:
    """A stored measured table with the host's verdict joined on: adds ``kept`` to the struct.

    Only failed hosts take part in the join, each in ``HOST_PARTS`` parts that
    the documents of one host are spread over.
    """
    bad, part, at = (free_name(measured, n) for n in ("bad_host", "part", "at_host"))
    failed = host_verdicts(measured, host, name).where("host_failed")
    failed = failed.select(
        F.col("host").alias(at),
        F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias(part),
        F.lit(True).alias(bad),
    )
    spread = F.pmod(F.xxhash64("doc_id", f"{name}.n_words", f"{name}.word_chars"), F.lit(HOST_PARTS)).cast("int")
    joined = measured.join(failed, measured[host].eqNullSafe(failed[at]) & (spread == failed[part]), "left")
    kept = ~F.col(f"{name}.base_failed") & F.col(bad).isNull()
    return joined.withColumn(name, F.col(name).withField("kept", kept)).select(*measured.columns)


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without those that fail the rules or come from a failed host; columns unchanged."""
    name = free_name(docs, "measured")
    scratch = Scratch(docs.sparkSession, "quality-rules")
    measured = scratch.store(measure(docs, name))
    return judge(measured, host, name).where(F.col(f"{name}.kept")).select(docs.columns)

"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host (with all its subdomains) and the start of a path. Each URL
is expanded into the expressions a rule for it could have: every suffix of its
host with every start of its path that is as long as some rule's path. URLs
and rules meet on a short hash of the expression; equal full digests confirm
the match, and the longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_DIGITS = 8


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` has the columns host, path and verdict. The longest rule that
    fits wins; of equally long ones the one with the longer host, then
    ``block``. URLs that no rule fits get ``default`` and a null rule, as do
    null URLs and those without ``://``, whose host and path are empty.
    """
    known = rules.select(
        F.struct(
            F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"), "verdict",
        ).alias("rule"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.length("path").alias("path_length"),
    ).withColumn("short", F.substring("rule_digest", 1, HASH_DIGITS))
    # At most one entry for each length a path can have.
    lengths = known.agg(F.coalesce(F.collect_set("path_length"), F.array().cast("array<int>"))).scalar()

    parts = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")
    )
    urls = pages.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    distinct = urls.where("host != ''").distinct()
    starts = distinct.select("host", "path", F.explode(suffixes).alias("suffix"), lengths.alias("lengths")).select(
        "host", "path", "suffix", F.explode(F.filter("lengths", lambda n: n <= F.length("path"))).alias("n")
    )
    expressions = starts.select(
        "host", "path", _digest(F.col("suffix"), F.col("path").substr(F.lit(1), F.col("n"))).alias("digest")
    ).withColumn("start", F.substring("digest", 1, HASH_DIGITS))
    matches = expressions.join(
        known, (expressions["start"] == known["short"]) & (expressions["digest"] == known["rule_digest"])
    )
    decided = matches.groupBy(F.col("host").alias("of_host"), F.col("path").alias("of_path")).agg(
        F.max("rule").alias("best")
    )
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    joined = judged.join(decided, (F.col("host") == F.col("of_host")) & (F.col("path") == F.col("of_path")), "left")
    return joined.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )

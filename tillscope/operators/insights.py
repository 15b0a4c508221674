"""Analyses over the result tables: rankings, alerts and headline figures.

Each takes a health, promotion or price index table (live, or reloaded from
its written files) and returns a small table. Sorts put missing values last
in both directions and break ties on the row's keys, so the same input always
gives the same rows in the same order.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import false_if_null
from tillscope.functions.ranking import asc, desc, rank_all, top_n
from tillscope.schema import (
    DESCRIPTION,
    ITEM,
    RATE_COLUMNS,
    SECTION,
    STORE,
    SUB_DEPARTMENT,
    SUPPLIER,
)

SUMMARY_KEYS = [STORE, ITEM, DESCRIPTION, SUPPLIER, SUB_DEPARTMENT, SECTION]
CORRELATION_METRICS = RATE_COLUMNS + ["data_health_score"]


def _summary_ties() -> list[Column]:
    return [asc(k) for k in SUMMARY_KEYS]


# ---- data health -----------------------------------------------------------


def worst_stores(health: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stores with the lowest health score."""
    return top_n(health, [asc("data_health_score"), asc(STORE)], n)


def rank_suppliers_by_health(health: DataFrame) -> DataFrame:
    """All suppliers from the least to the most trustworthy data."""
    return rank_all(health, [asc("data_health_score"), asc(SUPPLIER)]).orderBy("rank")


def unreliable(min_score: float, max_rate: float) -> Column:
    """Score below ``min_score`` or any rounded rate above ``max_rate``, both strict."""
    worst_rate = F.greatest(*[F.col(r) for r in RATE_COLUMNS])
    return false_if_null(F.col("data_health_score") < min_score) | false_if_null(
        worst_rate > max_rate
    )


def flag_unreliable(
    health: DataFrame, min_score: float = 70.0, max_rate: float = 0.10, key: str = STORE
) -> DataFrame:
    """Every group with an ``unreliable`` flag, ranked by ascending score."""
    flagged = health.withColumn("unreliable", unreliable(min_score, max_rate))
    return rank_all(flagged, [asc("data_health_score"), asc(key)]).orderBy("rank")


def unreliable_stores(
    health: DataFrame, min_score: float = 50.0, max_rate: float = 0.50, n: int = 10
) -> DataFrame:
    """The ``n`` worst unreliable stores with their score and five rates."""
    kept = health.where(unreliable(min_score, max_rate)).select(
        STORE, "data_health_score", *RATE_COLUMNS
    )
    return top_n(kept, [asc("data_health_score"), asc(STORE)], n)


def health_kpis(health: DataFrame, min_score: float = 70.0, max_rate: float = 0.10) -> DataFrame:
    """One row: exact median store score and the number of unreliable stores."""
    return health.agg(
        F.median("data_health_score").alias("median_score"),
        F.count_if(unreliable(min_score, max_rate)).alias("unreliable_stores"),
    )


def health_metric_correlation(health: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of the five rates and the score.

    Each coefficient uses the rows where both metrics are present; it is null
    with fewer than two such rows or when either metric is constant on them.
    Computed as covariance over the product of deviations with a guarded
    division, since a constant column must give null rather than an error.
    """
    metrics = CORRELATION_METRICS
    position = {m: i for i, m in enumerate(metrics)}

    def coefficient(x: str, y: str) -> Column:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
        if x == y:
            return F.when(F.stddev_samp(xs) > 0, F.lit(1.0))
        return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))

    def name(x: str, y: str) -> str:
        i, j = sorted((position[x], position[y]))
        return f"c{i}_{j}"

    # Each unordered pair is computed once, so the matrix is exactly symmetric.
    unordered = [(x, y) for x, y in product(metrics, repeat=2) if position[x] <= position[y]]
    one_row = health.agg(*[coefficient(x, y).alias(name(x, y)) for x, y in unordered])
    cells = [
        F.struct(
            F.lit(x).alias("metric_x"),
            F.lit(y).alias("metric_y"),
            F.col(name(x, y)).alias("correlation"),
        )
        for x, y in product(metrics, repeat=2)
    ]
    return one_row.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")


# ---- promotions ------------------------------------------------------------


def zero_filled(summary: DataFrame) -> DataFrame:
    """The promotion table with every missing number shown as 0; text stays null.

    This reads an unknown uplift or depth as zero, as a quick-look table does;
    the lists below use it only when asked (``fill_zero=True``).
    """
    numeric_types = ("double", "long", "integer")
    numeric = [f.name for f in summary.schema.fields if f.dataType.typeName() in numeric_types]
    return summary.na.fill(0, subset=numeric)


def _source(summary: DataFrame, fill_zero: bool) -> DataFrame:
    return zero_filled(summary) if fill_zero else summary


def promo_preview(summary: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by key, with missing numbers shown as 0 (text stays null)."""
    filled = zero_filled(summary)
    cols = SUMMARY_KEYS[:4] + [
        "promo_uplift_pct",
        "promo_coverage_sku",
        "avg_discount_depth_all",
        "baseline_avg_price",
        "promo_avg_price",
    ]
    ranked = top_n(filled.select(*SUMMARY_KEYS, *cols[4:]), _summary_ties(), n)
    return ranked.select("rank", *cols)


def top_uplift(summary: DataFrame, n: int = 10, fill_zero: bool = False) -> DataFrame:
    """The ``n`` promotion rows with the highest uplift."""
    ranked = top_n(_source(summary, fill_zero), [desc("promo_uplift_pct"), *_summary_ties()], n)
    return ranked.select(
        "rank", STORE, ITEM, DESCRIPTION, "promo_uplift_pct", "promo_coverage_sku"
    )


def top_coverage(summary: DataFrame, n: int = 10, fill_zero: bool = False) -> DataFrame:
    """The ``n`` promotion rows whose item is promoted in the largest share of its stores."""
    ranked = top_n(_source(summary, fill_zero), [desc("promo_coverage_sku"), *_summary_ties()], n)
    return ranked.select(
        "rank", STORE, ITEM, DESCRIPTION, "promo_coverage_sku", "promo_uplift_pct"
    )


LEADERBOARD_COLUMNS = [
    STORE,
    ITEM,
    DESCRIPTION,
    SUPPLIER,
    "promo_uplift_pct",
    "promo_coverage_sku",
    "avg_discount_depth_all",
]


def promo_leaderboard(
    summary: DataFrame, columns: list[str] | None = None, n: int = 50, fill_zero: bool = False
) -> DataFrame:
    """The top ``n`` rows by uplift, then coverage, with the chosen columns."""
    columns = columns or LEADERBOARD_COLUMNS
    order = [desc("promo_uplift_pct"), desc("promo_coverage_sku"), *_summary_ties()]
    return top_n(_source(summary, fill_zero), order, n).select("rank", *columns)


def depth_vs_uplift(summary: DataFrame, fill_zero: bool = False) -> DataFrame:
    """(average discount depth, uplift) points of rows where both are known."""
    return _source(summary, fill_zero).select(
        F.col("avg_discount_depth_all").alias("avg_discount_depth"),
        F.col("promo_uplift_pct").alias("uplift_pct"),
    ).na.drop()


def top_uplift_prices(summary: DataFrame, n: int = 10, fill_zero: bool = False) -> DataFrame:
    """Baseline and promotion prices of the top-uplift rows that have both."""
    ranked = top_n(_source(summary, fill_zero), [desc("promo_uplift_pct"), *_summary_ties()], n)
    return ranked.select("rank", ITEM, "baseline_avg_price", "promo_avg_price").na.drop()


def _insight_columns() -> list[str]:
    return ["rank", STORE, ITEM, DESCRIPTION, SUPPLIER, "promo_uplift_pct", "avg_discount_depth_all"]


def high_roi_promos(
    summary: DataFrame,
    min_uplift: float = 0.40,
    max_depth: float = 0.15,
    n: int = 20,
    fill_zero: bool = False,
) -> DataFrame:
    """Strong uplift at a shallow discount: promotions worth repeating."""
    kept = _source(summary, fill_zero).where(
        false_if_null(F.col("promo_uplift_pct") >= min_uplift)
        & false_if_null(F.col("avg_discount_depth_all") <= max_depth)
    )
    return top_n(kept, [desc("promo_uplift_pct"), *_summary_ties()], n).select(*_insight_columns())


def over_discounted_skus(
    summary: DataFrame,
    min_depth: float = 0.25,
    max_uplift: float = 0.10,
    n: int = 20,
    fill_zero: bool = False,
) -> DataFrame:
    """Deep discount with little uplift: promotions that give margin away.

    With ``fill_zero=True`` an unknown uplift counts as zero, so promotions
    without enough days to measure appear here too.
    """
    kept = _source(summary, fill_zero).where(
        false_if_null(F.col("avg_discount_depth_all") >= min_depth)
        & false_if_null(F.col("promo_uplift_pct") <= max_uplift)
    )
    return top_n(kept, [desc("avg_discount_depth_all"), *_summary_ties()], n).select(
        *_insight_columns()
    )


# ---- price index -----------------------------------------------------------


def store_mean_price_index(index: DataFrame) -> DataFrame:
    """Per store: unweighted mean of its known cell indices, ranked ascending."""
    means = (
        index.where(F.col(STORE).isNotNull() & F.col("price_index").isNotNull())
        .groupBy(STORE)
        .agg(F.avg("price_index").alias("mean_price_index"))
    )
    return rank_all(means, [asc("mean_price_index"), asc(STORE)]).orderBy("rank")


def price_index_extremes(store_means: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` cheapest and ``n`` dearest stores by mean index; a store may be on both sides."""
    means = store_means.select(STORE, "mean_price_index")
    low = top_n(means, [asc("mean_price_index"), asc(STORE)], n, "position")
    high = top_n(means, [desc("mean_price_index"), asc(STORE)], n, "position")
    cols = ["side", "position", STORE, "mean_price_index"]
    return low.withColumn("side", F.lit("lowest")).select(*cols).unionByName(
        high.withColumn("side", F.lit("highest")).select(*cols)
    )


def list_stores(index: DataFrame) -> DataFrame:
    """Distinct stores of the price index, sorted by code point."""
    return index.where(F.col(STORE).isNotNull()).select(STORE).distinct().orderBy(STORE)


def price_index_drilldown(index: DataFrame, store: str | None = None) -> DataFrame:
    """Cells of one store, or of all stores, from cheapest to dearest."""
    chosen = index if store is None else index.where(F.col(STORE) == F.lit(store))
    order = [asc("price_index"), asc(STORE), asc(SUB_DEPARTMENT), asc(SECTION)]
    return rank_all(chosen, order).orderBy("rank")

"""Promotions: which store-item pairs were on promotion, and with what effect.

A line is a promotion line when it sold at least ``threshold`` below its list
price. A store-item pair is on promotion when it had promotion lines on at
least ``min_days`` distinct days. For every pair the mean daily units on
promotion and baseline days give the uplift; per item, coverage (the share of
its stores where it is on promotion) and price statistics complete the
promotion summary table.

Plan shape. The line table is scanned and shuffled once: lines are reduced to
one row per (store, item, day) carrying sums and counts of every measure, with
map-side partial aggregation, so a hot store or item costs no more than any
other. Every other table is an aggregate of that day table or of the pair
table built from it, so no step joins back to the lines, except the per-line
report, which needs one row per line by definition. The promotion summary
keeps all of this in one linear chain so the day table is computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import discount_depth, is_promo_line, safe_mean, zero_if_null
from tillscope.functions.skew import attach_key_values
from tillscope.schema import (
    DESCRIPTION,
    ITEM,
    PRICE,
    QUANTITY,
    RRP,
    SALE_DATE,
    SECTION,
    STORE,
    SUB_DEPARTMENT,
    SUPPLIER,
)

PAIR = [STORE, ITEM]
# Sums and counts carried from days to pairs, from which every line mean is rebuilt.
_MEASURE_SUMS = ["qty_sum", "price_sum", "price_n", "rrp_sum", "rrp_n", "depth_sum", "depth_n"]
ATTRIBUTES = [ITEM, DESCRIPTION, SUPPLIER, SUB_DEPARTMENT, SECTION]


def line_promo_columns(threshold: float = 0.10) -> list[Column]:
    return [
        discount_depth().alias("discount_depth"),
        is_promo_line(threshold).alias("is_promo_line"),
    ]


def day_totals(lines: DataFrame, threshold: float = 0.10) -> DataFrame:
    """One row per (store, item, day) present among the lines, missing keys included.

    Carries sums and counts of quantity, realised price, list price and
    discount depth, so any mean over lines can be rebuilt exactly from it, and
    whether any line of the day was a promotion line.
    """
    flagged = lines.select(
        STORE, ITEM, SALE_DATE, QUANTITY, PRICE, RRP, *line_promo_columns(threshold)
    )
    return flagged.groupBy(STORE, ITEM, SALE_DATE).agg(
        F.count(F.lit(1)).alias("line_n"),
        F.sum(QUANTITY).alias("qty_sum"),
        F.sum(PRICE).alias("price_sum"),
        F.count(PRICE).alias("price_n"),
        F.sum(RRP).alias("rrp_sum"),
        F.count(RRP).alias("rrp_n"),
        F.sum("discount_depth").alias("depth_sum"),
        F.count("discount_depth").alias("depth_n"),
        F.bool_or("is_promo_line").alias("promo"),
    )


def pair_totals(days: DataFrame, min_days: int = 2) -> DataFrame:
    """One row per (store, item) of the day table, missing keys included.

    ``promo_days`` counts distinct dated days with a promotion line (they need
    not be consecutive); ``on_promo`` is set only for real pairs, with both
    store and item present.
    """
    dated = F.col(SALE_DATE).isNotNull()
    pairs = days.groupBy(STORE, ITEM).agg(
        F.count_if(dated & F.col("promo")).alias("promo_days"),
        F.count_if(dated).alias("sale_days"),
        F.sum("line_n").alias("line_n"),
        F.sum("qty_sum").alias("qty_sum"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
        F.sum("rrp_sum").alias("rrp_sum"),
        F.sum("rrp_n").alias("rrp_n"),
        F.sum("depth_sum").alias("depth_sum"),
        F.sum("depth_n").alias("depth_n"),
    )
    real_pair = F.col(STORE).isNotNull() & F.col(ITEM).isNotNull()
    return pairs.withColumn("on_promo", real_pair & (F.col("promo_days") >= min_days))


def daily_pair_sales(days: DataFrame) -> DataFrame:
    """Per store, item and day (all present): net units, mean price, mean list price, promo."""
    return days.where(
        F.col(STORE).isNotNull() & F.col(ITEM).isNotNull() & F.col(SALE_DATE).isNotNull()
    ).select(
        STORE,
        ITEM,
        SALE_DATE,
        zero_if_null(F.col("qty_sum")).alias("units"),
        safe_mean(F.col("price_sum"), F.col("price_n")).alias("price"),
        safe_mean(F.col("rrp_sum"), F.col("rrp_n")).alias("rrp"),
        F.col("promo"),
    )


def promo_days_by_pair(pairs: DataFrame) -> DataFrame:
    """Per pair with a dated line: distinct promotion days, distinct sale days, status."""
    return pairs.where(
        F.col(STORE).isNotNull() & F.col(ITEM).isNotNull() & (F.col("sale_days") > 0)
    ).select(STORE, ITEM, "promo_days", "sale_days", "on_promo")


def on_promo_pair_count(pairs: DataFrame) -> DataFrame:
    """One row: the number of store-item pairs and how many are on promotion."""
    return pairs.where(F.col(STORE).isNotNull() & F.col(ITEM).isNotNull()).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if("on_promo").alias("on_promo_pairs"),
    )


def line_promo_flags(
    lines: DataFrame, pairs: DataFrame, id_columns: tuple[str, ...] = (), threshold: float = 0.10
) -> DataFrame:
    """Every line with its discount depth, promotion-line flag and its pair's status.

    The pair status is attached back on (store, item) with hot pairs split
    (see ``attach_key_values``); lines without a store or item are not part
    of a pair and are never on promotion.
    """
    status = pairs.where(F.col(STORE).isNotNull() & F.col(ITEM).isNotNull()).select(
        *PAIR, "line_n", F.col("on_promo").alias("_pair_on_promo")
    )
    others = [c for c in id_columns if c not in PAIR]
    flagged = lines.select(*others, *PAIR, *line_promo_columns(threshold))
    joined = attach_key_values(flagged, status, PAIR, "line_n", ["_pair_on_promo"], null_safe=False)
    return joined.select(
        *id_columns,
        "discount_depth",
        "is_promo_line",
        F.coalesce(F.col("_pair_on_promo"), F.lit(False)).alias("on_promo"),
    )


def pair_promo_uplift(daily: DataFrame, *more: Column) -> DataFrame:
    """Per pair: mean daily units on baseline and promotion days, day counts and uplift.

    An absent side has mean 0. The uplift is (promo - baseline) / baseline,
    only when the baseline is positive, both sides have at least two days and
    promotion units are not zero. ``more`` are further aggregates per pair.
    """
    promo, base = F.col("promo"), ~F.col("promo")
    per_pair = daily.groupBy(STORE, ITEM).agg(
        zero_if_null(F.avg(F.when(base, F.col("units")))).alias("baseline_units"),
        zero_if_null(F.avg(F.when(promo, F.col("units")))).alias("promo_units"),
        F.count_if(promo).alias("promo_days_count"),
        F.count_if(base).alias("baseline_days_count"),
        *more,
    )
    b, p = F.col("baseline_units"), F.col("promo_units")
    gated = (
        (b > 0)
        & (F.col("promo_days_count") >= 2)
        & (F.col("baseline_days_count") >= 2)
        & (p != 0)
    )
    return per_pair.withColumn("promo_uplift_pct", F.when(gated, F.try_divide(p - b, b)))


def sku_baseline_promo_price(daily: DataFrame) -> DataFrame:
    """Per item across stores: mean daily price on baseline and on promotion days."""
    return daily.groupBy(ITEM).agg(
        F.avg(F.when(~F.col("promo"), F.col("price"))).alias("baseline_avg_price"),
        F.avg(F.when(F.col("promo"), F.col("price"))).alias("promo_avg_price"),
    )


def sku_promo_coverage(pairs: DataFrame) -> DataFrame:
    """Per item: share of the stores with a line for it where the pair is on promotion."""
    return (
        pairs.where(F.col(STORE).isNotNull() & F.col(ITEM).isNotNull())
        .groupBy(ITEM)
        .agg(F.avg(F.col("on_promo").cast("double")).alias("promo_coverage_sku"))
    )


def sku_price_by_promo_status(pairs: DataFrame) -> DataFrame:
    """Per item and pair status: mean price, list price and depth over lines, and units.

    Lines without a store or date count here, with status false when they
    belong to no pair.
    """
    return (
        pairs.where(F.col(ITEM).isNotNull())
        .groupBy(ITEM, "on_promo")
        .agg(
            safe_mean(F.sum("price_sum"), F.sum("price_n")).alias("avg_price"),
            safe_mean(F.sum("rrp_sum"), F.sum("rrp_n")).alias("avg_rrp"),
            safe_mean(F.sum("depth_sum"), F.sum("depth_n")).alias("avg_discount_depth"),
            zero_if_null(F.sum("qty_sum")).alias("units"),
        )
    )


def sku_price_stats(by_status: DataFrame) -> DataFrame:
    """Per item: unweighted means of its status groups' means, and total units."""
    return by_status.groupBy(ITEM).agg(
        F.avg("avg_price").alias("avg_price_all"),
        F.avg("avg_rrp").alias("avg_rrp_all"),
        F.avg("avg_discount_depth").alias("avg_discount_depth_all"),
        F.sum("units").alias("units_all"),
    )


def sku_attributes(lines: DataFrame) -> DataFrame:
    """Distinct (item, description, supplier, sub-department, section) tuples, nulls kept."""
    return lines.select(*ATTRIBUTES).distinct()


def _pair_summary_totals(days: DataFrame, min_days: int) -> DataFrame:
    """Pair totals plus the pair's uplift measures and daily-price partial sums."""
    dated = F.col(SALE_DATE).isNotNull()
    promo, base = dated & F.col("promo"), dated & ~F.col("promo")
    units = zero_if_null(F.col("qty_sum"))
    day_price = safe_mean(F.col("price_sum"), F.col("price_n"))
    pairs = days.groupBy(STORE, ITEM).agg(
        F.count_if(promo).alias("promo_days"),
        F.count_if(dated).alias("sale_days"),
        zero_if_null(F.avg(F.when(base, units))).alias("baseline_units"),
        zero_if_null(F.avg(F.when(promo, units))).alias("promo_units"),
        F.count_if(base).alias("baseline_days_count"),
        F.sum(F.when(base, day_price)).alias("base_price_sum"),
        F.count(F.when(base, day_price)).alias("base_price_n"),
        F.sum(F.when(promo, day_price)).alias("promo_price_sum"),
        F.count(F.when(promo, day_price)).alias("promo_price_n"),
        *[F.sum(c).alias(c) for c in _MEASURE_SUMS],
    )
    real_pair = F.col(STORE).isNotNull() & F.col(ITEM).isNotNull()
    return pairs.withColumn("on_promo", real_pair & (F.col("promo_days") >= min_days))


def _mean_of_present(*values: Column) -> Column:
    """Unweighted mean of the non-null values among ``values``; null when all are null."""
    total = sum((F.coalesce(v, F.lit(0.0)) for v in values), F.lit(0.0))
    present = sum((v.isNotNull().cast("int") for v in values), F.lit(0))
    return F.when(present > 0, total / present)


def promo_summary(lines: DataFrame, threshold: float = 0.10, min_days: int = 2) -> DataFrame:
    """The promotion result table: one row per store-item pair and item attribute tuple.

    One linear chain over one scan: lines to day totals, day totals to pair
    totals (with each pair's uplift and daily-price sums), and item-level
    values (coverage, price statistics by pair status, baseline and promotion
    prices) attached to every pair row by one window over the item, whose
    partitions hold one row per store selling the item. Only the attribute
    tuples come from a second, narrow scan, joined on the item code.
    """
    pairs = _pair_summary_totals(day_totals(lines, threshold), min_days)
    item = Window.partitionBy(ITEM)
    on, off = F.col("on_promo"), ~F.col("on_promo")

    def over_item(column: Column) -> Column:
        return column.over(item)

    def status_mean(status: Column, total: str, count: str) -> Column:
        present = over_item(F.max(status.cast("int"))) > 0
        mean = over_item(F.sum(F.when(status, F.col(total)))) / over_item(
            F.sum(F.when(status, F.col(count)))
        )
        return F.when(present, mean)

    real_store = F.col(STORE).isNotNull()
    with_items = pairs.where(F.col(ITEM).isNotNull()).select(
        "*",
        over_item(F.avg(F.when(real_store, on.cast("double")))).alias("promo_coverage_sku"),
        _mean_of_present(
            status_mean(on, "price_sum", "price_n"), status_mean(off, "price_sum", "price_n")
        ).alias("avg_price_all"),
        _mean_of_present(
            status_mean(on, "rrp_sum", "rrp_n"), status_mean(off, "rrp_sum", "rrp_n")
        ).alias("avg_rrp_all"),
        _mean_of_present(
            status_mean(on, "depth_sum", "depth_n"), status_mean(off, "depth_sum", "depth_n")
        ).alias("avg_discount_depth_all"),
        zero_if_null(over_item(F.sum("qty_sum"))).alias("units_all"),
        safe_mean(
            over_item(F.sum(F.when(real_store, F.col("base_price_sum")))),
            over_item(F.sum(F.when(real_store, F.col("base_price_n")))),
        ).alias("baseline_avg_price"),
        safe_mean(
            over_item(F.sum(F.when(real_store, F.col("promo_price_sum")))),
            over_item(F.sum(F.when(real_store, F.col("promo_price_n")))),
        ).alias("promo_avg_price"),
    )
    dated_pairs = with_items.where(F.col(STORE).isNotNull() & (F.col("sale_days") > 0))
    uplift = dated_pairs.withColumn("promo_days_count", F.col("promo_days"))
    b, p = F.col("baseline_units"), F.col("promo_units")
    gated = (b > 0) & (F.col("promo_days_count") >= 2) & (F.col("baseline_days_count") >= 2) & (p != 0)
    uplift = uplift.withColumn("promo_uplift_pct", F.when(gated, F.try_divide(p - b, b)))
    attributes = sku_attributes(lines).where(F.col(ITEM).isNotNull())
    return uplift.join(attributes, ITEM, "left").select(
        STORE,
        ITEM,
        "baseline_units",
        "promo_units",
        "promo_days_count",
        "baseline_days_count",
        "promo_uplift_pct",
        DESCRIPTION,
        SUPPLIER,
        SUB_DEPARTMENT,
        SECTION,
        "promo_coverage_sku",
        "avg_price_all",
        "avg_rrp_all",
        "avg_discount_depth_all",
        "units_all",
        "baseline_avg_price",
        "promo_avg_price",
    )

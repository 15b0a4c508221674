"""Data health: how trustworthy each store's and supplier's lines are, from 0 to 100.

Each line is flagged as missing a value, a return, carrying a bad list price,
priced far from its list price, or a duplicate of another line for the same
store, day and item. Groups are scored on completeness, uniqueness, validity
and the stability of their list prices.

Plan shape. Line flags are narrow projections. Duplicate detection needs the
number of lines per duplicate key; instead of a window over the line table
(which would put a hot key's lines in one task), lines are first aggregated per
(duplicate key, group) with map-side partial aggregation, so a key held by a
third of all lines collapses to one row per task before any shuffle. The
per-key totals are then a window over that small aggregate. Group-wide bounds
for the consistency score are scalar subqueries, not cross joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import (
    any_null,
    bad_list_price,
    extreme_price,
    missing_any,
    negative_quantity,
    round_half_even,
)
from tillscope.functions.skew import attach_key_values
from tillscope.schema import (
    BARCODE,
    DESCRIPTION,
    ITEM,
    RATE_COLUMNS,
    RRP,
    SALE_DATE,
    STORE,
    SUPPLIER,
)

FLAG_COLUMNS = ["missing_any", "dup_key", "neg_qty", "bad_rrp", "extreme_price"]
_VALUE_FLAGS = ["missing_any", "neg_qty", "bad_rrp", "extreme_price"]

ITEM_KEY = [STORE, SALE_DATE, ITEM]
_KEY_COLUMNS = ["_k_store", "_k_date", "_k_item", "_k_barcode", "_k_description"]

HEALTH_WEIGHTS = {
    "score_completeness": 0.30,
    "score_uniqueness": 0.30,
    "score_validity": 0.25,
    "score_consistency": 0.15,
}


def with_value_flags(lines: DataFrame, extreme_price_factor: float = 10.0) -> DataFrame:
    """Add the per-line flags that need no other line: missing, return, bad RRP, extreme."""
    return lines.select(
        "*",
        missing_any().alias("missing_any"),
        negative_quantity().alias("neg_qty"),
        bad_list_price().alias("bad_rrp"),
        extreme_price(extreme_price_factor).alias("extreme_price"),
    )


def uses_fallback_key(lines: DataFrame) -> Column:
    """Scalar subquery: true when any line lacks its store, date or item code.

    Then every line is keyed by store, date, barcode and description instead.
    """
    return F.coalesce(lines.select(F.bool_or(any_null(ITEM_KEY))).scalar(), F.lit(False))


def with_duplicate_key(lines: DataFrame) -> DataFrame:
    """Add the duplicate key as five columns, the unused parts masked to null, and key_mode.

    The key choice is one scalar subquery, evaluated once into a column.
    """
    decided = lines.withColumn("_fallback", uses_fallback_key(lines))
    fallback = F.col("_fallback")
    return decided.select(
        *lines.columns,
        F.col(STORE).alias("_k_store"),
        F.col(SALE_DATE).alias("_k_date"),
        F.when(~fallback, F.col(ITEM)).alias("_k_item"),
        F.when(fallback, F.col(BARCODE)).alias("_k_barcode"),
        F.when(fallback, F.col(DESCRIPTION)).alias("_k_description"),
        F.when(fallback, F.lit("barcode_description"))
        .otherwise(F.lit("item_code"))
        .alias("key_mode"),
    )


def line_quality_flags(
    lines: DataFrame, id_columns: tuple[str, ...] = (), extreme_price_factor: float = 10.0
) -> DataFrame:
    """Every line with its five health flags and the duplicate key mode.

    A line is a duplicate when its key occurs on two or more lines (missing
    key parts compare equal), so all copies of a repeated line are flagged.
    Key counts are pre-aggregated (a hot key collapses map-side) and attached
    back to the lines with hot keys split (see ``attach_key_values``).
    """
    keyed = with_duplicate_key(with_value_flags(lines, extreme_price_factor))
    counts = keyed.groupBy(*_KEY_COLUMNS).agg(F.count(F.lit(1)).alias("_key_lines"))
    attached = attach_key_values(keyed, counts, _KEY_COLUMNS, "_key_lines", ["_key_lines"])
    return attached.select(
        *id_columns,
        "missing_any",
        "neg_qty",
        "bad_rrp",
        "extreme_price",
        (F.col("_key_lines") >= 2).alias("dup_key"),
        "key_mode",
    )


def duplicate_key_mode(lines: DataFrame) -> DataFrame:
    """One row: the key used for duplicates, lines lacking an item-code key part,
    and lines whose key occurs two or more times."""
    keyed = with_duplicate_key(lines.select(STORE, SALE_DATE, ITEM, BARCODE, DESCRIPTION))
    per_key = keyed.groupBy(*_KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(any_null(ITEM_KEY)).alias("null_key"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("null_key"), F.lit(0)).cast("bigint").alias("null_key_lines"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("duplicate_lines"),
    )
    mode = F.when(F.col("null_key_lines") > 0, F.lit("barcode_description")).otherwise(
        F.lit("item_code")
    )
    return totals.select(mode.alias("key_mode"), "null_key_lines", "duplicate_lines")


FINE_KEY = [STORE, SALE_DATE, ITEM, BARCODE, DESCRIPTION]
_RATE_OF = {
    "missing_rate": "missing_any",
    "dup_rate": "dup_key",
    "neg_qty_rate": "neg_qty",
    "bad_rrp_rate": "bad_rrp",
    "extreme_price_rate": "extreme_price",
}


def _rates_from_masked_counts(counts: DataFrame, by_column: str, by: str) -> DataFrame:
    """Rates per group from counts per (masked duplicate key[, group]).

    Lines per duplicate key are a window over the count rows of that key;
    when the group is the store, which is part of the key, the counts are
    already partitioned by the key and the window needs no shuffle.
    """
    key_total = F.sum("n").over(Window.partitionBy(*_KEY_COLUMNS))
    per_key = counts.withColumn("dup_key", F.when(key_total >= 2, F.col("n")).otherwise(0))
    sums = (
        per_key.where(F.col(by_column).isNotNull())
        .groupBy(F.col(by_column).alias(by))
        .agg(F.sum("n").alias("rows"), *[F.sum(f).alias(f) for f in FLAG_COLUMNS])
    )
    return _rates(sums, by)


def _rates(sums: DataFrame, by: str) -> DataFrame:
    """Rates from the number of lines and of flagged lines per group."""
    return sums.select(
        by,
        F.col("rows").cast("bigint").alias("rows"),
        *[
            (F.col(flag).cast("double") / F.col("rows")).alias(rate)
            for rate, flag in _RATE_OF.items()
        ],
    )


def _masked_grouping(by: str) -> tuple[list[str], str]:
    # The store is already the first key part, so grouping by it adds nothing.
    if by == STORE:
        return list(_KEY_COLUMNS), "_k_store"
    return [*_KEY_COLUMNS, by], by


def issue_rates(lines: DataFrame, by: str, extreme_price_factor: float = 10.0) -> DataFrame:
    """Per non-null ``by`` value: line count and the share of lines with each flag.

    Flags are computed over all lines, including those whose ``by`` value is
    missing, because duplicates are found across groups. Lines are reduced
    to one row per duplicate key with map-side partial aggregation first, so
    a key held by a third of all lines collapses before the shuffle.
    """
    flagged = with_value_flags(lines, extreme_price_factor)
    totals = [F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(f)).alias(f) for f in _VALUE_FLAGS]]
    if by == STORE:
        counts = with_duplicate_key(flagged).groupBy(*_KEY_COLUMNS).agg(*totals)
        return _rates_from_masked_counts(counts, "_k_store", by)
    # A line is no duplicate when it is the only one of its key; then the key's least group is its own.
    per_key = with_duplicate_key(lines).groupBy(*_KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n"), F.min(by).alias(by))
    single = per_key.where((F.col("n") == 1) & F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("_single"))
    sums = flagged.where(F.col(by).isNotNull()).groupBy(by).agg(*totals).withColumnRenamed("n", "rows")
    joined = sums.join(single, by, "left")
    return _rates(joined.withColumn("dup_key", F.col("rows") - F.coalesce("_single", F.lit(0))), by)


def duplicate_key_counts(
    lines: DataFrame, by: str | None = None, extreme_price_factor: float = 10.0
) -> DataFrame:
    """Line and flag counts per (store, date, item, barcode, description[, by]).

    Both duplicate keys are coarser than this grain, so duplicate counts under
    either key, and the choice between them, can be derived from it later,
    for example from a continuously maintained table.
    """
    keys = FINE_KEY + ([by] if by and by not in FINE_KEY else [])
    flagged = with_value_flags(lines, extreme_price_factor)
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(f)).alias(f) for f in _VALUE_FLAGS],
    )


def issue_rates_from_key_counts(counts: DataFrame, by: str) -> DataFrame:
    """Issue rates per non-null ``by`` value from fine-grained key counts.

    The duplicate key in force is decided over all counted lines.
    """
    group_cols, by_column = _masked_grouping(by)
    keyed = with_duplicate_key(counts)
    masked = keyed.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), *[F.sum(f).alias(f) for f in _VALUE_FLAGS]
    )
    return _rates_from_masked_counts(masked, by_column, by)


def rrp_dispersion(lines: DataFrame, by: str) -> DataFrame:
    """Per non-null ``by`` value: mean over items of the sample deviation of list price.

    Items with fewer than two list prices have no deviation and are skipped;
    a group without any has a null mean and ``items_with_std`` 0.
    """
    per_item = (
        lines.where(F.col(by).isNotNull())
        .groupBy(by, ITEM)
        .agg(F.stddev_samp(RRP).alias("_std"), F.count(RRP).alias("_n"))
    )
    item_std = F.when(F.col(ITEM).isNotNull() & (F.col("_n") >= 2), F.col("_std"))
    return per_item.groupBy(by).agg(
        F.avg(item_std).alias("avg_rrp_std"),
        F.count(item_std).alias("items_with_std"),
    )


def health_scores(rates: DataFrame, dispersion: DataFrame, by: str) -> DataFrame:
    """Combine rates and list price dispersion into the four component scores and the total.

    Consistency is relative to the other groups: 1 minus the min-max scaled
    dispersion, or 1 for every group when at most one group has a dispersion.
    Rates and the total are rounded half to even to 4 places at the end.
    """
    scored = rates.join(dispersion.select(by, "avg_rrp_std"), by, "left")
    bounds = dispersion.select(
        F.struct(
            F.count("avg_rrp_std").alias("n"),
            F.min("avg_rrp_std").alias("lo"),
            F.max("avg_rrp_std").alias("hi"),
        )
    ).scalar()
    scored = scored.withColumn("_bounds", bounds)
    s, b = F.col("avg_rrp_std"), F.col("_bounds")
    consistency = F.when(b["n"] <= 1, F.lit(1.0)).otherwise(
        F.lit(1.0) - F.try_divide(s - b["lo"], b["hi"] - b["lo"])
    )
    scored = scored.select(
        "*",
        (F.lit(1.0) - F.col("missing_rate")).alias("score_completeness"),
        (F.lit(1.0) - F.col("dup_rate")).alias("score_uniqueness"),
        (
            F.lit(1.0)
            - F.greatest(
                F.col("neg_qty_rate"), F.col("bad_rrp_rate"), F.col("extreme_price_rate")
            )
        ).alias("score_validity"),
        consistency.alias("score_consistency"),
    )
    total = (
        F.col("score_completeness") * HEALTH_WEIGHTS["score_completeness"]
        + F.col("score_uniqueness") * HEALTH_WEIGHTS["score_uniqueness"]
        + F.col("score_validity") * HEALTH_WEIGHTS["score_validity"]
        + F.col("score_consistency") * HEALTH_WEIGHTS["score_consistency"]
    ) * 100
    return scored.select(
        by,
        "rows",
        *[round_half_even(F.col(r)).alias(r) for r in RATE_COLUMNS],
        "score_completeness",
        "score_uniqueness",
        "score_validity",
        "avg_rrp_std",
        "score_consistency",
        round_half_even(total).alias("data_health_score"),
    )


def group_health(lines: DataFrame, by: str, extreme_price_factor: float = 10.0) -> DataFrame:
    """Health table for one grouping column (store or supplier)."""
    return health_scores(
        issue_rates(lines, by, extreme_price_factor), rrp_dispersion(lines, by), by
    )


def health_by_store(lines: DataFrame, extreme_price_factor: float = 10.0) -> DataFrame:
    """One row per store: rates, component scores and a health score from 0 to 100."""
    return group_health(lines, STORE, extreme_price_factor)


def health_by_supplier(lines: DataFrame, extreme_price_factor: float = 10.0) -> DataFrame:
    """One row per supplier; the flags use every line, with or without a supplier."""
    return group_health(lines, SUPPLIER, extreme_price_factor)


def health_by_week(lines: DataFrame, extreme_price_factor: float = 10.0) -> DataFrame:
    """Health of every store and supplier per week of sale, weeks named by their Monday.

    Scores as in ``group_health`` with a name's week as the group, so
    consistency compares over all weeks of all stores, or of all suppliers.
    The flags use every line; lines without a date or name are in no row.
    """
    week = F.date_trunc("week", SALE_DATE).cast("date")
    tables = []
    for entity, name in {"store": STORE, "supplier": SUPPLIER}.items():
        known = F.col(name).isNotNull() & F.col(SALE_DATE).isNotNull()
        group = F.when(known, F.struct(F.col(name).alias("name"), week.alias("week_start")))
        scored = group_health(lines.withColumn("name_week", group), "name_week", extreme_price_factor)
        tables.append(scored.select(F.lit(entity).alias("entity"), "name_week.*", *scored.columns[1:]))
    return tables[0].unionByName(tables[1])

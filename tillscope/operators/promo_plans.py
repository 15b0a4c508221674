"""Promotions as the stores planned them, held against what the tills sold.

A plan is one row of the promotion calendar: a store, an item, and its first
and last day. Plans without all four, or ending before they start, plan
nothing. Sales come in as day totals, so the joins on store and item meet one
row a day however many lines a pair has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import safe_mean, zero_if_null
from tillscope.operators.promotions import PAIR, pair_promo_uplift
from tillscope.schema import ITEM, SALE_DATE, STORE

PERIOD = [*PAIR, "starts_on", "ends_on"]


def planned_periods(calendar: DataFrame) -> DataFrame:
    """The distinct periods that plan something (store, item, starts_on, ends_on)."""
    return calendar.select(*PERIOD).dropna().where("starts_on <= ends_on").distinct()


def planned_weeks(calendar: DataFrame) -> DataFrame:
    """(store, item, week) for every Monday-to-Sunday week with a planned day, named by its Monday."""
    first, last = (F.date_trunc("week", day).cast("date") for day in ("starts_on", "ends_on"))
    weeks = F.explode(F.sequence(first, last, F.expr("interval 7 days")))
    return planned_periods(calendar).select(*PAIR, weeks.alias("week")).distinct()


def promo_summary_by_week(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Uplift of each pair over its planned promotion weeks alone.

    ``daily`` is the daily pair sales. ``promo_weeks`` counts the planned weeks
    in which the pair sold; pairs that did not sell in any have no row.
    """
    dated = daily.withColumn("week", F.date_trunc("week", SALE_DATE).cast("date"))
    kept = dated.join(planned_weeks(calendar), [*PAIR, "week"])
    uplift = pair_promo_uplift(kept, F.count_distinct("week").alias("promo_weeks"))
    return uplift.select(*PAIR, "promo_weeks", *[c for c in uplift.columns if c not in (*PAIR, "promo_weeks")])


def promo_plan_check(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every plan with its sale days, the days it ran, and the mean discount given.

    ``days`` is the day table of the lines. Repeated plans each keep their row.
    """
    periods = planned_periods(calendar)
    sold = days.select(*PAIR, SALE_DATE, "promo", "depth_sum", "depth_n")
    found = (
        periods.join(sold, PAIR)
        .where(F.col(SALE_DATE).between(F.col("starts_on"), F.col("ends_on")))
        .groupBy(*PERIOD)
        .agg(
            F.count(F.lit(1)).alias("sale_days"),
            F.count_if("promo").alias("promo_days"),
            safe_mean(F.sum("depth_sum"), F.sum("depth_n")).alias("actual_discount"),
        )
    )
    return calendar.join(found, PERIOD, "left").select(
        "promo_id",
        STORE,
        ITEM,
        "planned_discount",
        F.coalesce("sale_days", F.lit(0)).alias("sale_days"),
        F.coalesce("promo_days", F.lit(0)).alias("promo_days"),
        "actual_discount",
    )


def overlapping_promo_plans(calendar: DataFrame, bucket_days: int = 16) -> DataFrame:
    """Every two plans of one store and item that share a day, with the days they share.

    Plans are listed under the periods of ``bucket_days`` days that they touch
    and meet only there, so a pair with years of plans compares those of the
    same weeks. Two plans are reported in the period where their overlap starts.
    """
    day = F.unix_date
    plans = calendar.select("promo_id", *PERIOD).dropna().where("starts_on <= ends_on")

    def bucket(date: Column) -> Column:
        return F.floor(day(date) / bucket_days)

    listed = plans.withColumn("bucket", F.explode(F.sequence(bucket(F.col("starts_on")), bucket(F.col("ends_on")))))
    other = listed.select(
        *PAIR, "bucket", F.col("promo_id").alias("other_promo_id"), F.col("starts_on").alias("other_starts_on"),
        F.col("ends_on").alias("other_ends_on"),
    )
    overlap_from, overlap_to = F.greatest("starts_on", "other_starts_on"), F.least("ends_on", "other_ends_on")
    met = listed.join(other, [*PAIR, "bucket"]).where(
        (F.col("promo_id") < F.col("other_promo_id")) & (overlap_from <= overlap_to) & (bucket(overlap_from) == F.col("bucket"))
    )
    return met.select(
        "promo_id", "other_promo_id", *PAIR, overlap_from.alias("overlap_from"), overlap_to.alias("overlap_to"),
        (F.date_diff(overlap_to, overlap_from) + 1).cast("bigint").alias("overlap_days"),
    )


# How many average past plans the assumption that plans change nothing counts for.
PRIOR_PLANS = 10


def planned_promo_demand(
    daily: DataFrame, lines_start: DataFrame, calendar: DataFrame, first_day: dt.date
) -> DataFrame:
    """Units that each plan starting on ``first_day`` or later will probably sell.

    ``usual_units`` is what the pair sells in as many average days before
    ``first_day``. Plans that have ended by then show by what factor planned
    days differ from the same pair's other days; the factor that fits them
    best, by least squares, gives ``expected_units``. ``lines_start`` has the
    first date of all lines in its only column; later sales are not used.
    """
    before = F.lit(first_day)
    history = daily.where(F.col(SALE_DATE) < before).select(*PAIR, SALE_DATE, "units")
    of_pair = history.groupBy(*PAIR).agg(F.sum("units").alias("pair_units"))
    start = lines_start.toDF("start").select("start", F.date_diff(before, "start").alias("days")).where("days > 0")
    planned_days = F.date_diff("ends_on", "starts_on") + 1

    # One row in ``start``.
    past = planned_periods(calendar).join(F.broadcast(start)).where((F.col("starts_on") >= F.col("start")) & (F.col("ends_on") < before))
    past = past.withColumn("other_days", F.col("days") - planned_days).where("other_days > 0")
    in_plan = F.col(SALE_DATE).between(F.col("starts_on"), F.col("ends_on"))
    sold = past.join(history, PAIR).where(in_plan).groupBy(*PERIOD).agg(F.sum("units").alias("sold"))
    shown = past.join(of_pair, PAIR).join(sold, PERIOD, "left").withColumn("sold", zero_if_null(F.col("sold")))
    shown = shown.withColumn("usual", (F.col("pair_units") - F.col("sold")) / F.col("other_days") * planned_days)
    prior = F.lit(float(PRIOR_PLANS)) * F.avg(F.col("usual") * F.col("usual"))
    factor = (F.sum(F.col("usual") * F.col("sold")) + prior) / (F.sum(F.col("usual") * F.col("usual")) + prior)
    factor = shown.agg(F.greatest(F.coalesce(F.when(prior > 0, factor), F.lit(1.0)), F.lit(0.0))).scalar()

    coming = calendar.select("promo_id", *PERIOD).dropna(subset=PERIOD).where((F.col("starts_on") >= before) & (F.col("starts_on") <= F.col("ends_on")))
    usual = zero_if_null(F.col("pair_units") / start.agg(F.max("days")).scalar() * planned_days)
    placed = coming.join(of_pair, PAIR, "left").withColumn("usual_units", usual)
    return placed.select(
        "promo_id", *PAIR, planned_days.cast("bigint").alias("planned_days"), "usual_units",
        F.greatest(F.col("usual_units") * factor, F.lit(0.0)).alias("expected_units"),
    )

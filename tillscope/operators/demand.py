"""What promotions and prices do to the units sold, from the daily pair sales.

All analyses start from one row per store, item and day, so that their joins
and windows meet a pair's days, not its till lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import zero_if_null
from tillscope.operators.promotions import PAIR
from tillscope.schema import ITEM, SALE_DATE, SECTION, STORE

# Below this, prices or units of an item hardly vary.
LEAST_VARIATION = 1e-9


def promo_episodes(daily: DataFrame, max_gap: int = 7) -> DataFrame:
    """Every unbroken promotion of an item in a store, with its first and last day and its units.

    An episode goes on over days without sales, up to ``max_gap`` days from one
    promotion day to the next; a day sold without promotion ends it.
    """
    days = Window.partitionBy(*PAIR).orderBy(SALE_DATE)
    goes_on = F.lag("promo").over(days) & (F.date_diff(SALE_DATE, F.lag(SALE_DATE).over(days)) <= max_gap)
    starts = (~F.coalesce(goes_on, F.lit(False))).cast("int")
    numbered = daily.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(days))
    return (
        numbered.where("promo")
        .groupBy(*PAIR, "episode")
        .agg(
            F.min(SALE_DATE).alias("first_day"),
            F.max(SALE_DATE).alias("last_day"),
            F.count(F.lit(1)).alias("promo_days"),
            F.sum("units").alias("units"),
        )
        .drop("episode")
    )


def item_price_elasticity(daily: DataFrame) -> DataFrame:
    """Per item, by how many percent its daily units change when its price rises by one percent.

    The slope of log units on log price over all days with both above zero,
    each less its mean over the days of the same store, so that dear and cheap
    stores don't count as price changes. ``r2`` is the share of the variation
    in units that the price explains.
    """
    logs = daily.where("units > 0 and price > 0").select(*PAIR, F.ln("price").alias("x"), F.ln("units").alias("y"))
    n = F.count(F.lit(1))
    pairs = logs.groupBy(*PAIR).agg(
        n.alias("days"),
        (F.var_pop("x") * n).alias("xx"),
        (F.covar_pop("x", "y") * n).alias("xy"),
        (F.var_pop("y") * n).alias("yy"),
    )
    xx, xy, yy = (F.col(c) for c in ("xx", "xy", "yy"))
    items = pairs.groupBy(ITEM).agg(*[F.sum(c).alias(c) for c in ("days", "xx", "xy", "yy")])
    return items.select(
        ITEM,
        "days",
        F.when(xx >= LEAST_VARIATION, xy / xx).alias("elasticity"),
        F.when((xx >= LEAST_VARIATION) & (yy >= LEAST_VARIATION), xy * xy / (xx * yy)).alias("r2"),
    )


def item_sections(lines: DataFrame) -> DataFrame:
    """(item, section): the section that most lines of the item name; of equally common ones, the first."""
    counted = lines.where(F.col(ITEM).isNotNull() & F.col(SECTION).isNotNull()).groupBy(ITEM, SECTION).count()
    most = F.min(F.struct(-F.col("count"), F.col(SECTION).alias("section")))["section"]
    return counted.groupBy(ITEM).agg(most.alias(SECTION))


def promo_cannibalisation(daily: DataFrame, sections: DataFrame) -> DataFrame:
    """What an item's promotions take from the other items of its section in the same store.

    Weeks run from Monday to Sunday. A pair's normal share of its store's
    units comes from its weeks without promotion; its deviation in a week is
    what it sold beyond that share. ``own_change`` is its mean deviation in
    promotion weeks. ``others_change`` is how much lower or higher the summed
    deviations of the section's other items are in those weeks than in the
    pair's other weeks, each item counting only while it isn't promoted itself.
    """
    week = F.date_trunc("week", SALE_DATE).cast("date")
    sold = daily.groupBy(*PAIR, week.alias("week")).agg(F.sum("units").alias("units"), F.bool_or("promo").alias("promo"))
    span = daily.agg(F.min(week).alias("first"), F.max(week).alias("last"))
    # One row; weeks without sales count as well.
    all_weeks = span.select(F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("week"))
    pairs = sold.select(*PAIR).distinct()
    full = pairs.join(F.broadcast(all_weeks)).join(sold, [*PAIR, "week"], "left")
    of_store = sold.groupBy(STORE, "week").agg(F.sum("units").alias("store_units"))
    full = full.join(of_store, [STORE, "week"], "left").select(
        *PAIR, "week", zero_if_null(F.col("units")).alias("units"), zero_if_null(F.col("store_units")).alias("store_units"),
        F.coalesce("promo", F.lit(False)).alias("promo"),
    )
    pair = Window.partitionBy(*PAIR)
    normal, normal_store = (F.sum(F.when(~F.col("promo"), F.col(c))).over(pair) for c in ("units", "store_units"))
    share = F.when(normal_store > 0, normal / normal_store).otherwise(0.0)
    deviation = F.col("units") - share * F.col("store_units")
    placed = full.withColumn("deviation", deviation).join(sections, ITEM)
    unpromoted = F.when(F.col("promo"), 0.0).otherwise(F.col("deviation"))
    of_section = placed.groupBy(STORE, SECTION, "week").agg(F.sum(unpromoted).alias("section_deviation"))
    others = placed.join(of_section, [STORE, SECTION, "week"]).withColumn("others", F.col("section_deviation") - unpromoted)
    promo = F.col("promo")
    return (
        others.groupBy(*PAIR, SECTION)
        .agg(
            F.count_if(promo).alias("promo_weeks"),
            F.avg(F.when(promo, F.col("deviation"))).alias("own_change"),
            (F.avg(F.when(promo, F.col("others"))) - F.avg(F.when(~promo, F.col("others")))).alias("others_change"),
        )
        .where("own_change is not null and others_change is not null")
    )

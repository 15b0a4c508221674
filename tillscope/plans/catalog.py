"""Named reports over a folder of tables.

Every function here takes a Spark session and the folder that holds the
``pos_lines`` (and, for exports, ``export_files`` and ``export_rows``) Parquet
tables, and returns a DataFrame. They are the entry points a scheduler or
notebook calls; the operators they compose live in ``tillscope.operators``.

Parameters take the values the chain's analysts use by default: a 10%
discount threshold, two promotion days, an extreme price factor of 10 and the
focal supplier pattern ``corvane``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.columns import extreme_price, is_promo_line
from tillscope.operators import (
    cleaning,
    demand,
    health,
    hierarchy,
    insights,
    item_range,
    list_prices,
    misspellings,
    pricing,
    profile,
    promo_plans,
    promotions,
)
from tillscope.plans import jobs
from tillscope.plans.workspace import fresh_output_dir, job_output_dir
from tillscope.schema import PRICE
from tillscope.sources import delivered, exports, pos
from tillscope.sources.pos import read_lines, table_path
from tillscope.sources.results import read_result, same_rows, table_dir

FOCAL_PATTERN = "corvane"
DISCOUNT_THRESHOLD = 0.10
PROMO_MIN_DAYS = 2
EXTREME_PRICE_FACTOR = 10.0
FORECAST_FROM = dt.date(2024, 5, 13)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir)


def _lines_with_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, keep=("line_id",))


def _export_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    files = spark.read.parquet(table_path(tables_dir, "export_files"))
    rows = spark.read.parquet(table_path(tables_dir, "export_rows"))
    return files, rows


# ---- loading ---------------------------------------------------------------


def load_pos_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed line export as the 14-column line table."""
    return _lines(spark, tables_dir)


def clean_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the line table with re-sent lines once and one spelling per name; returns the written table."""
    out_dir = fresh_output_dir(spark, "clean_lines")
    # The price follows from other columns, so it is neither shuffled nor stored with the distinct lines.
    sent = _lines_with_id(spark, tables_dir).drop(PRICE)
    cleaning.distinct_lines(sent).write.option("compression", "zstd").parquet(f"{out_dir}/distinct_lines")
    lines = pos.load_pos_parquet(spark, f"{out_dir}/distinct_lines", keep=("line_id",))
    cleaning.spelling_corrections(lines).write.parquet(f"{out_dir}/spelling_corrections")
    corrections = spark.read.parquet(f"{out_dir}/spelling_corrections")
    cleaning.unify_spellings(lines, corrections).write.option("compression", "zstd").parquet(f"{out_dir}/lines")
    return spark.read.parquet(f"{out_dir}/lines")


def map_export_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted export file and canonical column: the raw header that feeds it, and its position."""
    files, _ = _export_tables(spark, tables_dir)
    return exports.map_export_headers(files)


def export_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted export file and typed column: present raw values and how many failed to parse."""
    files, rows = _export_tables(spark, tables_dir)
    return exports.export_parse_report(files, rows)


def load_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every accepted export into the line table, write it and the rejected file list.

    Returns the written line table.
    """
    files, rows = _export_tables(spark, tables_dir)
    out_dir = fresh_output_dir(spark, "export_lines")
    exports.rejected_files(files).write.parquet(f"{out_dir}/rejected_files")
    exports.load_exports(files, rows).write.parquet(f"{out_dir}/lines")
    return spark.read.parquet(f"{out_dir}/lines")


def _delivered_cells(spark: SparkSession, tables_dir: str, formats: tuple[str, ...], out_dir: str) -> DataFrame:
    """Parse the delivered files once, list the unusable ones, and return the stored cells."""
    files = spark.read.parquet(f"{tables_dir}/sales_files.parquet")
    delivered.parse_files(files, formats).write.mode("overwrite").parquet(f"{out_dir}/cells")
    cells = spark.read.parquet(f"{out_dir}/cells")
    delivered.unusable_files(cells).write.mode("overwrite").parquet(f"{out_dir}/unusable_files")
    return cells


def load_export_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of all delivered text and Parquet files, each read by its own header."""
    formats = delivered.TEXT_FORMATS + delivered.PARQUET_FORMATS
    return delivered.delivered_lines(
        _delivered_cells(spark, tables_dir, formats, fresh_output_dir(spark, "delivered_exports"))
    )


def load_sales_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of all delivered workbooks, each read by its own header."""
    return delivered.delivered_lines(
        _delivered_cells(
            spark, tables_dir, delivered.WORKBOOK_FORMATS, fresh_output_dir(spark, "delivered_workbooks")
        )
    )


def sales_files_to_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five KPI tables from the lines of all delivered files; returns store health."""
    out_dir = job_output_dir(spark, "delivered_kpis")
    cells = _delivered_cells(spark, tables_dir, delivered.ALL_FORMATS, out_dir)
    jobs.run_all_kpis(
        spark, delivered.delivered_lines(cells), out_dir, FOCAL_PATTERN, DISCOUNT_THRESHOLD, PROMO_MIN_DAYS,
        EXTREME_PRICE_FACTOR, materialize_lines=True,
    )
    return read_result(spark, out_dir, "data_quality_store")


# ---- data health -----------------------------------------------------------


def line_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its missing, return, bad list price, extreme price and duplicate flags."""
    return health.line_quality_flags(
        _lines_with_id(spark, tables_dir), ("line_id",), EXTREME_PRICE_FACTOR
    )


def duplicate_key_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which key finds duplicate lines, how many lines lack an item-code key part, how many are duplicates."""
    return health.duplicate_key_mode(_lines(spark, tables_dir))


def issue_rates_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: line count and the share of lines with each data issue (unrounded)."""
    return health.issue_rates(_lines(spark, tables_dir), "Store_Name", EXTREME_PRICE_FACTOR)


def rrp_dispersion_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: mean over items of the sample deviation of list price, and how many items have one."""
    return health.rrp_dispersion(_lines(spark, tables_dir), "Store_Name")


def rrp_dispersion_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: mean over items of the sample deviation of list price, and how many items have one."""
    return health.rrp_dispersion(_lines(spark, tables_dir), "Supplier")


def health_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: issue rates, component scores and a data health score from 0 to 100."""
    return health.health_by_store(_lines(spark, tables_dir), EXTREME_PRICE_FACTOR)


def health_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: issue rates, component scores and a data health score from 0 to 100."""
    return health.health_by_supplier(_lines(spark, tables_dir), EXTREME_PRICE_FACTOR)


def health_by_store_and_supplier_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and supplier health per week of sale, to see whether data quality improves."""
    return health.health_by_week(_lines(spark, tables_dir), EXTREME_PRICE_FACTOR)


def worst_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stores with the lowest data health score."""
    return insights.worst_stores(health_by_store(spark, tables_dir), n=10)


def rank_suppliers_by_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All suppliers from the least to the most trustworthy data."""
    return insights.rank_suppliers_by_health(health_by_supplier(spark, tables_dir))


def flag_unreliable_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store ranked by score, flagged unreliable below 70 or with any issue rate above 10%."""
    return insights.flag_unreliable(health_by_store(spark, tables_dir), 70.0, 0.10)


def unreliable_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten worst stores that score below 50 or have an issue rate above 50%."""
    return insights.unreliable_stores(health_by_store(spark, tables_dir), 50.0, 0.50, n=10)


def health_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median store health score and the number of unreliable stores."""
    return insights.health_kpis(health_by_store(spark, tables_dir), 70.0, 0.10)


def health_metric_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations between the five store issue rates and the health score."""
    return insights.health_metric_correlation(health_by_store(spark, tables_dir))


# ---- promotions ------------------------------------------------------------


def _days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promotions.day_totals(_lines(spark, tables_dir), DISCOUNT_THRESHOLD)


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promotions.pair_totals(_days(spark, tables_dir), PROMO_MIN_DAYS)


def line_promo_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its discount depth, whether it sold on promotion and its pair's promotion status."""
    lines = _lines_with_id(spark, tables_dir)
    pairs = promotions.pair_totals(promotions.day_totals(lines, DISCOUNT_THRESHOLD), PROMO_MIN_DAYS)
    return promotions.line_promo_flags(lines, pairs, ("line_id",), DISCOUNT_THRESHOLD)


def promo_days_by_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store-item pair: distinct promotion days, distinct sale days and promotion status."""
    return promotions.promo_days_by_pair(_pairs(spark, tables_dir))


def on_promo_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many store-item pairs there are and how many are on promotion."""
    return promotions.on_promo_pair_count(_pairs(spark, tables_dir))


def daily_pair_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, item and day: net units, mean realised price, mean list price, any promotion line."""
    return promotions.daily_pair_sales(_days(spark, tables_dir))


def pair_promo_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store-item pair: mean daily units on baseline and promotion days, day counts and uplift."""
    return promotions.pair_promo_uplift(daily_pair_sales(spark, tables_dir))


def _promo_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "promo_calendar"))


def promo_summary_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion uplift of each pair over the weeks in which its store planned to promote the item."""
    return promo_plans.promo_summary_by_week(daily_pair_sales(spark, tables_dir), _promo_calendar(spark, tables_dir))


def promo_plan_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every planned promotion with the days it sold, the days it ran and the discount it gave."""
    return promo_plans.promo_plan_check(_days(spark, tables_dir), _promo_calendar(spark, tables_dir))


def overlapping_promo_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned promotions of the same item in the same store that overlap in time."""
    return promo_plans.overlapping_promo_plans(_promo_calendar(spark, tables_dir))


def planned_promo_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many units each promotion planned from 13 May 2024 on will sell, from the sales before."""
    lines = _lines(spark, tables_dir)
    return promo_plans.planned_promo_demand(
        daily_pair_sales(spark, tables_dir), lines.agg(F.min("Date_Of_Sale")), _promo_calendar(spark, tables_dir), FORECAST_FROM
    )


def promo_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day, last day and units of each unbroken promotion of an item in a store."""
    return demand.promo_episodes(daily_pair_sales(spark, tables_dir), max_gap=7)


def promo_cannibalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each item's promotions take from the other items of its section in the same store."""
    sections = demand.item_sections(_lines(spark, tables_dir))
    return demand.promo_cannibalisation(daily_pair_sales(spark, tables_dir), sections)


def item_price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly the units sold of each item react to its price; lines with an extreme price don't count."""
    lines = _lines(spark, tables_dir).where(~extreme_price(EXTREME_PRICE_FACTOR))
    return demand.item_price_elasticity(promotions.daily_pair_sales(promotions.day_totals(lines, DISCOUNT_THRESHOLD)))


def list_price_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last known list price of each line that lacks one; also writes the line table with these prices."""
    out_dir = fresh_output_dir(spark, "list_prices")
    lines = _lines_with_id(spark, tables_dir)
    list_prices.lines_without_list_price(lines).write.parquet(f"{out_dir}/lacking")
    lacking = spark.read.parquet(f"{out_dir}/lacking")
    list_prices.with_known_list_prices(lines, lacking).drop("line_id").write.parquet(f"{out_dir}/lines")
    promo = lacking.withColumn("RRP", F.col("list_price")).withColumn("is_promo_line", is_promo_line(DISCOUNT_THRESHOLD))
    return promo.dropDuplicates(["line_id"]).select("line_id", "known_on", "list_price", "is_promo_line")


def sku_baseline_promo_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: mean daily price on baseline days and on promotion days across stores."""
    return promotions.sku_baseline_promo_price(daily_pair_sales(spark, tables_dir))


def sku_promo_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: share of the stores selling it where it is on promotion."""
    return promotions.sku_promo_coverage(_pairs(spark, tables_dir))


def sku_price_by_promo_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and pair promotion status: mean price, list price and depth, and units."""
    return promotions.sku_price_by_promo_status(_pairs(spark, tables_dir))


def sku_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: mean of its status groups' price, list price and depth, and total units."""
    return promotions.sku_price_stats(sku_price_by_promo_status(spark, tables_dir))


def sku_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct item attribute tuples: code, description, supplier, sub-department and section."""
    return promotions.sku_attributes(_lines(spark, tables_dir))


def promo_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The promotion table: uplift, day counts, coverage, prices, depth and units per pair and
    attribute tuple."""
    return promotions.promo_summary(_lines(spark, tables_dir), DISCOUNT_THRESHOLD, PROMO_MIN_DAYS)


def promo_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten promotion rows by key, unknown numbers shown as zero."""
    return insights.promo_preview(promo_summary(spark, tables_dir), n=10)


def top_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten promotion rows with the highest uplift."""
    return insights.top_uplift(promo_summary(spark, tables_dir), n=10)


def top_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten promotion rows of the most widely promoted items."""
    return insights.top_coverage(promo_summary(spark, tables_dir), n=10)


def promo_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty promotion rows ranked by uplift, then coverage."""
    return insights.promo_leaderboard(promo_summary(spark, tables_dir), n=50)


def depth_vs_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average discount depth against uplift for promotion rows that have both."""
    return insights.depth_vs_uplift(promo_summary(spark, tables_dir))


def top_uplift_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline and promotion prices of the top-uplift rows that have both."""
    return insights.top_uplift_prices(promo_summary(spark, tables_dir), n=10)


def high_roi_promos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to twenty promotions with at least 40% uplift at a discount of at most 15%."""
    return insights.high_roi_promos(promo_summary(spark, tables_dir), 0.40, 0.15, n=20)


def over_discounted_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to twenty promotions with at least 25% discount but at most 10% uplift."""
    return insights.over_discounted_skus(promo_summary(spark, tables_dir), 0.25, 0.10, n=20)


def sales_by_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, units and promotion sales from the whole chain down to each section."""
    return hierarchy.sales_by_hierarchy(_lines(spark, tables_dir), DISCOUNT_THRESHOLD)


def distinct_items_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different items each store sold in the 28 days up to each day, from daily summaries that it writes."""
    path = f"{fresh_output_dir(spark, 'item_range')}/daily_items"
    item_range.daily_item_sketches(_lines(spark, tables_dir)).write.parquet(path)
    return item_range.distinct_items_until(spark.read.parquet(path), days=28)


def misspelled_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier names and item descriptions that differ by one typing error."""
    return misspellings.misspelled_names(_lines(spark, tables_dir))


# ---- price index -----------------------------------------------------------


def supplier_cell_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, sub-department, section and supplier: mean realised price and net units."""
    return pricing.supplier_cell_prices(_lines(spark, tables_dir))


def focal_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every supplier name and whether it belongs to the focal supplier."""
    return pricing.focal_suppliers(_lines(spark, tables_dir), FOCAL_PATTERN)


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, sub-department and section: focal and peer unit-weighted prices and their ratio."""
    return pricing.price_index(_lines(spark, tables_dir), FOCAL_PATTERN)


def price_index_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One headline price index: unit-weighted focal and peer prices over their priced cells."""
    return pricing.price_index_rollup(price_index(spark, tables_dir))


def store_mean_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: the unweighted mean of its cell price indices, ranked from cheapest."""
    return insights.store_mean_price_index(price_index(spark, tables_dir))


def price_index_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five cheapest and the five dearest stores by mean price index."""
    return insights.price_index_extremes(store_mean_price_index(spark, tables_dir), n=5)


def list_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stores present in the price index, sorted."""
    return insights.list_stores(price_index(spark, tables_dir))


def price_index_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All price index cells ranked from cheapest to dearest."""
    return insights.price_index_drilldown(price_index(spark, tables_dir), store=None)


# ---- profile ---------------------------------------------------------------


def profile_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, missing cells and their share for the line table."""
    return profile.profile_overview(_lines(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: type, non-null, missing and exact distinct counts."""
    return profile.profile_columns(_lines(spark, tables_dir))


def profile_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column counts with sketch-based distinct counts for high-cardinality columns."""
    return profile.profile_columns_approx(_lines(spark, tables_dir))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric column: range, sum, mean, deviation, exact quantiles, moments, zeros, negatives."""
    return profile.profile_numeric(_lines(spark, tables_dir))


def profile_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric column statistics with sketch-based quantiles."""
    return profile.profile_numeric_approx(_lines(spark, tables_dir))


def profile_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent values of each text column and of the sale date."""
    return profile.profile_top_values(_lines(spark, tables_dir), k=10)


def profile_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins of each numeric column."""
    return profile.profile_histogram(_lines(spark, tables_dir), bins=10)


def profile_text_and_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text length range per text column, and the first and last sale date."""
    return profile.profile_text_and_dates(_lines(spark, tables_dir))


def profile_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that are constant, unique, largely missing or largely zero."""
    lines = _lines(spark, tables_dir)
    return profile.profile_alerts(profile.profile_columns(lines), profile.zero_counts(lines))


# ---- jobs ------------------------------------------------------------------


def run_all_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five KPI tables to the job's folder; one row per table with its row count."""
    return jobs.run_all_kpis(
        spark,
        _lines(spark, tables_dir),
        job_output_dir(spark, "run_all_kpis"),
        FOCAL_PATTERN,
        DISCOUNT_THRESHOLD,
        PROMO_MIN_DAYS,
        EXTREME_PRICE_FACTOR,
        materialize_lines=True,
    )


def supplier_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one report folder per supplier, each compared with all others; one row per supplier."""
    return jobs.supplier_reports(
        spark, _lines(spark, tables_dir), job_output_dir(spark, "supplier_reports"), DISCOUNT_THRESHOLD, PROMO_MIN_DAYS,
        EXTREME_PRICE_FACTOR,
    )


def data_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store and supplier health tables; one row per table with its row count."""
    return jobs.data_quality_job(
        spark, _lines(spark, tables_dir), job_output_dir(spark, "data_quality"), EXTREME_PRICE_FACTOR
    )


def promos_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the promotion table; one row with its row count."""
    return jobs.promos_job(
        spark,
        _lines(spark, tables_dir),
        job_output_dir(spark, "promos"),
        DISCOUNT_THRESHOLD,
        PROMO_MIN_DAYS,
    )


def pricing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the price index and its roll-up; one row per table with its row count."""
    return jobs.pricing_job(
        spark, _lines(spark, tables_dir), job_output_dir(spark, "pricing"), FOCAL_PATTERN
    )


def profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the seven profile tables; one row per table with its row count."""
    return jobs.profile_job(spark, _lines(spark, tables_dir), job_output_dir(spark, "profile"))


def reload_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the KPI tables to a fresh folder, read each back, and compare with what was written.

    Each table is written as CSV and, from the same persisted rows, as
    Parquet, which stores doubles bit for bit. ``same_rows`` compares the CSV
    reload with the Parquet copy as multisets (see ``results.same_rows``).
    """
    out_dir = fresh_output_dir(spark, "reload_check")
    written = jobs.run_all_kpis(
        spark,
        _lines(spark, tables_dir),
        out_dir,
        FOCAL_PATTERN,
        DISCOUNT_THRESHOLD,
        PROMO_MIN_DAYS,
        EXTREME_PRICE_FACTOR,
        also_parquet=True,
    )
    written_names = {r.table_name for r in written.collect()}
    results = []
    for name in jobs.KPI_TABLES:
        reloaded = read_result(spark, out_dir, name)
        count = reloaded.count()
        if name not in written_names:
            results.append((name, count, None))
            continue
        exact = spark.read.parquet(table_dir(out_dir, name, "parquet")).select(*reloaded.columns)
        results.append((name, count, same_rows(reloaded, exact)))
    return spark.createDataFrame(results, "table_name string, row_count bigint, same_rows boolean")


def rejected_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files the loader refuses because of their extension, with that extension."""
    files, _ = _export_tables(spark, tables_dir)
    return exports.rejected_files(files)

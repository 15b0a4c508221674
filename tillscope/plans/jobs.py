"""Batch jobs that compute result tables and write them.

Each job takes the normalised line table once and builds every stage from
it, writes each result table (replacing any earlier output) and returns one
row per written table with its row count.

How the shared lines are held depends on where they come from. Lines read
from Parquet are not cached: normalising them is a projection that Catalyst
fuses into each stage's scan, and each stage reads only the columns it uses,
which costs less than caching all fourteen columns (at scale, caching would
spill the whole table to executor disks). Lines parsed from text or
workbooks are written once as Parquet to ``<out_dir>/_lines`` and read back
(``materialize_lines=True``), so parsing happens once and the stages start
from a short, durable lineage that survives the loss of any executor.

A rerun, also after a stop part way, rewrites every table of the job, so the
folder never keeps a mix of two runs once the job has finished. Each run
first records itself as running in ``<out_dir>/_run_status`` and, after the
last table, as complete with every table's row count; ``run_status`` reads
it, so a consumer can tell a finished folder from one left by a stopped run.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import health, pricing, profile, promotions
from tillscope.operators import supplier_reports as by_supplier
from tillscope.schema import SUPPLIER
from tillscope.sources.results import CSV_WRITE_OPTIONS, read_result, write_table

COUNTS_SCHEMA = "table_name string, row_count bigint"

KPI_TABLES = [
    "data_quality_store",
    "data_quality_supplier",
    "promo_summary",
    "price_index",
    "price_index_rollup",
]
PROFILE_TABLES = [
    "profile_overview",
    "profile_columns",
    "profile_numeric",
    "profile_top_values",
    "profile_histogram",
    "profile_text_and_dates",
    "profile_alerts",
]


LINES_SUBDIR = "_lines"
# Result tables written at the same time by one job.
MAX_CONCURRENT_TABLES = 4
STATUS_SUBDIR = "_run_status"
STATUS_SCHEMA = "run_id string, state string, recorded_at timestamp, table_name string, row_count bigint"


def _record_status(
    spark: SparkSession, out_dir: str, run_id: str, state: str, counts: list[tuple[str, int]]
) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, state, now, name, count) for name, count in counts] or [
        (run_id, state, now, None, None)
    ]
    spark.createDataFrame(rows, STATUS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(out_dir, STATUS_SUBDIR)
    )


def run_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last run's id, state ('running' or 'complete') and, when complete, its row counts.

    Empty when no job has written to ``out_dir``.
    """
    try:
        return spark.read.schema(STATUS_SCHEMA).parquet(os.path.join(out_dir, STATUS_SUBDIR))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
        return spark.createDataFrame([], STATUS_SCHEMA)


# A table built from other tables of the same job once they are written: (build, sources).
Derived = dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]]


def _write_all(
    spark: SparkSession,
    lines: DataFrame,
    builders: dict[str, Callable[[DataFrame], DataFrame]],
    out_dir: str,
    also_parquet: bool,
    materialize_lines: bool = False,
    derived: Derived | None = None,
) -> DataFrame:
    run_id = uuid.uuid4().hex
    _record_status(spark, out_dir, run_id, "running", [])
    if materialize_lines:
        staged = os.path.join(out_dir, LINES_SUBDIR)
        lines.write.mode("overwrite").parquet(staged)
        lines = spark.read.parquet(staged)
    # The tables are independent: their jobs are submitted together and share the cluster.
    with ThreadPoolExecutor(max_workers=min(len(builders), MAX_CONCURRENT_TABLES)) as pool:
        futures = {
            name: pool.submit(write_table, build(lines), out_dir, name, also_parquet)
            for name, build in builders.items()
        }
        counts = [(name, future.result()) for name, future in futures.items()]
    # Derived tables read their (small) source tables back instead of recomputing them.
    for name, (build, sources) in (derived or {}).items():
        inputs = [read_result(spark, out_dir, source) for source in sources]
        counts.append((name, write_table(build(*inputs), out_dir, name, also_parquet)))
    _record_status(spark, out_dir, run_id, "complete", counts)
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


def data_quality_builders(extreme_price_factor: float = 10.0) -> dict[str, Callable]:
    return {
        "data_quality_store": lambda df: health.health_by_store(df, extreme_price_factor),
        "data_quality_supplier": lambda df: health.health_by_supplier(df, extreme_price_factor),
    }


def promo_builders(threshold: float = 0.10, min_days: int = 2) -> dict[str, Callable]:
    return {"promo_summary": lambda df: promotions.promo_summary(df, threshold, min_days)}


def pricing_builders(focal_pattern: str) -> dict[str, Callable]:
    return {"price_index": lambda df: pricing.price_index(df, focal_pattern)}


PRICING_DERIVED: Derived = {
    "price_index_rollup": (pricing.price_index_rollup, ("price_index",)),
}


def profile_builders() -> dict[str, Callable]:
    return {
        "profile_overview": profile.profile_overview,
        "profile_columns": profile.profile_columns,
        "profile_numeric": profile.profile_numeric,
        "profile_top_values": profile.profile_top_values,
        "profile_histogram": profile.profile_histogram,
        "profile_text_and_dates": profile.profile_text_and_dates,
    }


PROFILE_DERIVED: Derived = {
    "profile_alerts": (profile.profile_alerts, ("profile_columns", "profile_numeric")),
}


def data_quality_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    extreme_price_factor: float = 10.0,
    also_parquet: bool = False,
    materialize_lines: bool = False,
) -> DataFrame:
    """Score data health by store and by supplier and write both tables."""
    return _write_all(
        spark, lines, data_quality_builders(extreme_price_factor), out_dir, also_parquet,
        materialize_lines,
    )


def promos_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    threshold: float = 0.10,
    min_days: int = 2,
    also_parquet: bool = False,
    materialize_lines: bool = False,
) -> DataFrame:
    """Detect promotions and write the promotion summary table."""
    return _write_all(
        spark, lines, promo_builders(threshold, min_days), out_dir, also_parquet, materialize_lines
    )


def pricing_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    focal_pattern: str,
    also_parquet: bool = False,
    materialize_lines: bool = False,
) -> DataFrame:
    """Compute the focal supplier's price index and roll-up and write both tables."""
    return _write_all(
        spark, lines, pricing_builders(focal_pattern), out_dir, also_parquet, materialize_lines,
        PRICING_DERIVED,
    )


def run_all_kpis(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    focal_pattern: str,
    threshold: float = 0.10,
    min_days: int = 2,
    extreme_price_factor: float = 10.0,
    also_parquet: bool = False,
    materialize_lines: bool = False,
) -> DataFrame:
    """Write the five KPI tables: store and supplier health, promotions, price index, roll-up.

    The profile is a separate job.
    """
    builders = {
        **data_quality_builders(extreme_price_factor),
        **promo_builders(threshold, min_days),
        **pricing_builders(focal_pattern),
    }
    return _write_all(
        spark, lines, builders, out_dir, also_parquet, materialize_lines, PRICING_DERIVED
    )


def profile_job(
    spark: SparkSession, lines: DataFrame, out_dir: str, materialize_lines: bool = False
) -> DataFrame:
    """Profile every column of the normalised line table and write the seven profile tables."""
    return _write_all(
        spark, lines, profile_builders(), out_dir, False, materialize_lines, PROFILE_DERIVED
    )


def supplier_reports(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    threshold: float = 0.10,
    min_days: int = 2,
    extreme_price_factor: float = 10.0,
) -> DataFrame:
    """Write one folder per supplier with its health, promotions and price index; one row per supplier.

    Folders are ``<out_dir>/reports/supplier_folder=<name and digest>/table=<table>``
    and hold CSV files with a header. Each table is computed once for all
    suppliers; a rerun replaces all folders.
    """
    staged = os.path.join(out_dir, "_tables")
    prices = pricing.supplier_cell_prices(lines)
    tables = {
        "data_quality_supplier": health.health_by_supplier(lines, extreme_price_factor),
        "promo_summary": promotions.promo_summary(lines, threshold, min_days).where(F.col(SUPPLIER).isNotNull()),
        "price_index": by_supplier.price_index_by_supplier(prices),
        "cell_prices": prices,
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(os.path.join(staged, name))
        tables[name] = spark.read.parquet(os.path.join(staged, name))
    mode = "overwrite"
    for name in ("data_quality_supplier", "promo_summary", "price_index"):
        folder = by_supplier.report_folder(F.col(SUPPLIER)).alias("supplier_folder")
        placed = tables[name].select("*", folder, F.lit(name).alias("table"))
        # Rows of one supplier come together in few files, large suppliers are split.
        placed.hint("rebalance", "supplier_folder").write.mode(mode).partitionBy("supplier_folder", "table").options(
            **CSV_WRITE_OPTIONS
        ).csv(os.path.join(out_dir, "reports"))
        mode = "append"
    promos = tables["promo_summary"].groupBy(SUPPLIER).agg(F.count(F.lit(1)).alias("promo_rows"))
    index = by_supplier.rollup_by_supplier(tables["price_index"], tables["cell_prices"])
    # A supplier without a priced cell still has all others as peers.
    nobody = pricing.price_index_rollup(pricing.price_index_from(tables["cell_prices"], "(?!)"))
    peers = nobody.select(F.col("peer_avg_price_rollup").alias("all_suppliers"))
    joined = tables["data_quality_supplier"].select(SUPPLIER, "data_health_score").join(promos, SUPPLIER, "left")
    joined = joined.join(index, SUPPLIER, "left").join(F.broadcast(peers))
    return joined.select(
        SUPPLIER,
        "data_health_score",
        F.coalesce("promo_rows", F.lit(0)).alias("promo_rows"),
        F.coalesce("index_rows", F.lit(0)).alias("index_rows"),
        "focal_avg_price_rollup",
        F.when(F.col("index_rows").isNull(), F.col("all_suppliers")).otherwise(F.col("peer_avg_price_rollup")).alias("peer_avg_price_rollup"),
        "price_index_rollup",
    )


STAGES = ("health", "promotions", "pricing", "profile")


def run_stages(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    stages: list[str] | tuple[str, ...] = ("all",),
    focal_pattern: str | None = None,
    threshold: float = 0.10,
    min_days: int = 2,
    extreme_price_factor: float = 10.0,
    also_parquet: bool = False,
    materialize_lines: bool = False,
) -> DataFrame:
    """Run the chosen stages over one line table and write their tables.

    ``"all"`` means health, promotions and pricing; the profile runs only when
    named. Pricing needs ``focal_pattern``.
    """
    chosen = set(stages)
    if "all" in chosen:
        chosen = (chosen - {"all"}) | {"health", "promotions", "pricing"}
    unknown = chosen - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    builders: dict[str, Callable] = {}
    derived: Derived = {}
    if "health" in chosen:
        builders.update(data_quality_builders(extreme_price_factor))
    if "promotions" in chosen:
        builders.update(promo_builders(threshold, min_days))
    if "pricing" in chosen:
        if not focal_pattern:
            raise ValueError("the pricing stage needs a focal supplier pattern")
        builders.update(pricing_builders(focal_pattern))
        derived.update(PRICING_DERIVED)
    if "profile" in chosen:
        builders.update(profile_builders())
        derived.update(PROFILE_DERIVED)
    return _write_all(
        spark, lines, builders, out_dir, also_parquet, materialize_lines, derived
    )

"""Reference SQL (DuckDB dialect) for the jobs' summaries of what they wrote.

A job returns one row per written table with its row count; each count must
equal the number of rows of the reference statement of that table.
"""

from __future__ import annotations

from tillscope.operators import health_sql, pricing_sql, profile_sql, promotions_sql


def _counts(tables: dict[str, str], extra: str = "") -> str:
    parts = [
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}))::BIGINT AS row_count{extra}"
        for name, sql in tables.items()
    ]
    return "\nUNION ALL\n".join(parts)


_KPI_TABLES = {
    "data_quality_store": health_sql.HEALTH_BY_STORE_SQL,
    "data_quality_supplier": health_sql.HEALTH_BY_SUPPLIER_SQL,
    "promo_summary": promotions_sql.PROMO_SUMMARY_SQL,
    "price_index": pricing_sql.PRICE_INDEX_SQL,
    "price_index_rollup": pricing_sql.PRICE_INDEX_ROLLUP_SQL,
}

RUN_ALL_KPIS_SQL = _counts(_KPI_TABLES)

DATA_QUALITY_JOB_SQL = _counts(
    {k: v for k, v in _KPI_TABLES.items() if k.startswith("data_quality")}
)

PROMOS_JOB_SQL = _counts({"promo_summary": promotions_sql.PROMO_SUMMARY_SQL})

PRICING_JOB_SQL = _counts({k: v for k, v in _KPI_TABLES.items() if k.startswith("price_index")})

PROFILE_JOB_SQL = _counts(
    {
        "profile_overview": profile_sql.PROFILE_OVERVIEW_SQL,
        "profile_columns": profile_sql.PROFILE_COLUMNS_SQL,
        "profile_numeric": profile_sql.PROFILE_NUMERIC_SQL,
        "profile_top_values": profile_sql.PROFILE_TOP_VALUES_SQL,
        "profile_histogram": profile_sql.PROFILE_HISTOGRAM_SQL,
        "profile_text_and_dates": profile_sql.PROFILE_TEXT_AND_DATES_SQL,
        "profile_alerts": profile_sql.PROFILE_ALERTS_SQL,
    }
)

# Every table written and read back holds the same rows as written.
RELOAD_RESULT_TABLES_SQL = _counts(_KPI_TABLES, extra=", true AS same_rows")

"""Reference SQL (DuckDB dialect) for the promotion reports.

Self-contained statements over a ``pos_lines`` view, used by the tests as an
independent statement of what ``tillscope.operators.promotions`` and the
promotion analyses in ``tillscope.operators.insights`` return. They work from
the lines directly (distinct counts, joins back to lines) rather than from
pre-aggregated day totals.
"""

from __future__ import annotations

# Lines with price, discount depth, promotion-line flag and their pair's status.
_LINES = """
lines AS (
    SELECT *, CASE WHEN Quantity > 0 THEN Total_Sales / Quantity END AS price
    FROM pos_lines
),
flagged AS (
    SELECT *,
           (RRP - price) / nullif(RRP, 0) AS depth,
           coalesce(price <= 0.9::DOUBLE * RRP, false) AS promo_line
    FROM lines
),
pairs AS (
    SELECT Store_Name, Item_Code,
           count(DISTINCT Date_Of_Sale) FILTER (WHERE promo_line) AS promo_days,
           count(DISTINCT Date_Of_Sale) AS sale_days,
           count(DISTINCT Date_Of_Sale) FILTER (WHERE promo_line) >= 2 AS on_promo
    FROM flagged
    WHERE Store_Name IS NOT NULL AND Item_Code IS NOT NULL
    GROUP BY Store_Name, Item_Code
),
lines_status AS (
    SELECT f.*, coalesce(p.on_promo, false) AS on_promo
    FROM flagged f LEFT JOIN pairs p
      ON p.Store_Name = f.Store_Name AND p.Item_Code = f.Item_Code
),
daily AS (
    SELECT Store_Name, Item_Code, Date_Of_Sale,
           coalesce(sum(Quantity), 0)::DOUBLE AS units,
           avg(price) AS price,
           avg(RRP) AS rrp,
           bool_or(promo_line) AS promo
    FROM flagged
    WHERE Store_Name IS NOT NULL AND Item_Code IS NOT NULL AND Date_Of_Sale IS NOT NULL
    GROUP BY Store_Name, Item_Code, Date_Of_Sale
),
uplift AS (
    SELECT Store_Name, Item_Code, baseline_units, promo_units, promo_days_count, baseline_days_count,
           CASE WHEN baseline_units > 0 AND promo_days_count >= 2 AND baseline_days_count >= 2
                     AND promo_units <> 0
                THEN (promo_units - baseline_units) / baseline_units END AS promo_uplift_pct
    FROM (
        SELECT Store_Name, Item_Code,
               coalesce(avg(units) FILTER (WHERE NOT promo), 0)::DOUBLE AS baseline_units,
               coalesce(avg(units) FILTER (WHERE promo), 0)::DOUBLE AS promo_units,
               count(*) FILTER (WHERE promo)::BIGINT AS promo_days_count,
               count(*) FILTER (WHERE NOT promo)::BIGINT AS baseline_days_count
        FROM daily
        GROUP BY Store_Name, Item_Code
    )
),
sku_prices AS (
    SELECT Item_Code,
           avg(price) FILTER (WHERE NOT promo) AS baseline_avg_price,
           avg(price) FILTER (WHERE promo) AS promo_avg_price
    FROM daily
    GROUP BY Item_Code
),
coverage AS (
    SELECT Item_Code, avg(on_promo::INT)::DOUBLE AS promo_coverage_sku
    FROM pairs
    GROUP BY Item_Code
),
by_status AS (
    SELECT Item_Code, on_promo,
           avg(price) AS avg_price, avg(RRP) AS avg_rrp, avg(depth) AS avg_discount_depth,
           coalesce(sum(Quantity), 0)::DOUBLE AS units
    FROM lines_status
    WHERE Item_Code IS NOT NULL
    GROUP BY Item_Code, on_promo
),
stats AS (
    SELECT Item_Code,
           avg(avg_price) AS avg_price_all, avg(avg_rrp) AS avg_rrp_all,
           avg(avg_discount_depth) AS avg_discount_depth_all, sum(units)::DOUBLE AS units_all
    FROM by_status
    GROUP BY Item_Code
),
attributes AS (
    SELECT DISTINCT Item_Code, Description, Supplier, Sub_Department, Section FROM pos_lines
),
summary AS (
    SELECT u.Store_Name, u.Item_Code, u.baseline_units, u.promo_units, u.promo_days_count,
           u.baseline_days_count, u.promo_uplift_pct,
           a.Description, a.Supplier, a.Sub_Department, a.Section,
           c.promo_coverage_sku, s.avg_price_all, s.avg_rrp_all, s.avg_discount_depth_all,
           s.units_all, p.baseline_avg_price, p.promo_avg_price
    FROM uplift u
    LEFT JOIN attributes a ON a.Item_Code = u.Item_Code
    LEFT JOIN coverage c ON c.Item_Code = u.Item_Code
    LEFT JOIN stats s ON s.Item_Code = u.Item_Code
    LEFT JOIN sku_prices p ON p.Item_Code = u.Item_Code
)
"""

LINE_PROMO_FLAGS_SQL = f"""
WITH {_LINES}
SELECT line_id, depth AS discount_depth, promo_line AS is_promo_line, on_promo FROM lines_status
"""

PROMO_DAYS_BY_PAIR_SQL = f"""
WITH {_LINES}
SELECT Store_Name, Item_Code, promo_days::BIGINT AS promo_days, sale_days::BIGINT AS sale_days, on_promo
FROM pairs WHERE sale_days > 0
"""

ON_PROMO_PAIR_COUNT_SQL = f"""
WITH {_LINES}
SELECT count(*)::BIGINT AS pairs, count(*) FILTER (WHERE on_promo)::BIGINT AS on_promo_pairs FROM pairs
"""

DAILY_PAIR_SALES_SQL = f"""
WITH {_LINES}
SELECT * FROM daily
"""

PAIR_PROMO_UPLIFT_SQL = f"""
WITH {_LINES}
SELECT * FROM uplift
"""

SKU_BASELINE_PROMO_PRICE_SQL = f"""
WITH {_LINES}
SELECT * FROM sku_prices
"""

SKU_PROMO_COVERAGE_SQL = f"""
WITH {_LINES}
SELECT * FROM coverage
"""

SKU_PRICE_BY_PROMO_STATUS_SQL = f"""
WITH {_LINES}
SELECT * FROM by_status
"""

SKU_PRICE_STATS_SQL = f"""
WITH {_LINES}
SELECT * FROM stats
"""

SKU_ATTRIBUTES_SQL = """
SELECT DISTINCT Item_Code, Description, Supplier, Sub_Department, Section FROM pos_lines
"""

PROMO_SUMMARY_SQL = f"""
WITH {_LINES}
SELECT * FROM summary
"""

_TIES = (
    "Store_Name ASC NULLS LAST, Item_Code ASC NULLS LAST, Description ASC NULLS LAST, "
    "Supplier ASC NULLS LAST, Sub_Department ASC NULLS LAST, Section ASC NULLS LAST"
)


def _top(order: str, n: int, columns: str, where: str = "TRUE", source: str = "summary") -> str:
    return f"""
WITH {_LINES}
SELECT rank, {columns} FROM (
    SELECT (row_number() OVER (ORDER BY {order}, {_TIES}))::INTEGER AS rank, *
    FROM {source} WHERE {where}
) WHERE rank <= {n}
"""


PROMO_PREVIEW_SQL = (
    f"WITH {_LINES}, filled AS ("
    "SELECT Store_Name, Item_Code, Description, Supplier, Sub_Department, Section, "
    "coalesce(promo_uplift_pct, 0) AS promo_uplift_pct, "
    "coalesce(promo_coverage_sku, 0) AS promo_coverage_sku, "
    "coalesce(avg_discount_depth_all, 0) AS avg_discount_depth_all, "
    "coalesce(baseline_avg_price, 0) AS baseline_avg_price, "
    "coalesce(promo_avg_price, 0) AS promo_avg_price FROM summary) "
    "SELECT rank, Store_Name, Item_Code, Description, Supplier, promo_uplift_pct, promo_coverage_sku, "
    "avg_discount_depth_all, baseline_avg_price, promo_avg_price FROM ("
    f"SELECT (row_number() OVER (ORDER BY {_TIES}))::INTEGER AS rank, * FROM filled) WHERE rank <= 10"
)

TOP_UPLIFT_SQL = _top(
    "promo_uplift_pct DESC NULLS LAST",
    10,
    "Store_Name, Item_Code, Description, promo_uplift_pct, promo_coverage_sku",
)

TOP_COVERAGE_SQL = _top(
    "promo_coverage_sku DESC NULLS LAST",
    10,
    "Store_Name, Item_Code, Description, promo_coverage_sku, promo_uplift_pct",
)

PROMO_LEADERBOARD_SQL = _top(
    "promo_uplift_pct DESC NULLS LAST, promo_coverage_sku DESC NULLS LAST",
    50,
    "Store_Name, Item_Code, Description, Supplier, promo_uplift_pct, promo_coverage_sku, "
    "avg_discount_depth_all",
)

DEPTH_VS_UPLIFT_SQL = f"""
WITH {_LINES}
SELECT avg_discount_depth_all AS avg_discount_depth, promo_uplift_pct AS uplift_pct
FROM summary WHERE avg_discount_depth_all IS NOT NULL AND promo_uplift_pct IS NOT NULL
"""

TOP_UPLIFT_PRICES_SQL = f"""
WITH {_LINES}
SELECT rank, Item_Code, baseline_avg_price, promo_avg_price FROM (
    SELECT (row_number() OVER (ORDER BY promo_uplift_pct DESC NULLS LAST, {_TIES}))::INTEGER AS rank, *
    FROM summary
) WHERE rank <= 10 AND Item_Code IS NOT NULL AND baseline_avg_price IS NOT NULL
  AND promo_avg_price IS NOT NULL
"""

HIGH_ROI_PROMOS_SQL = _top(
    "promo_uplift_pct DESC NULLS LAST",
    20,
    "Store_Name, Item_Code, Description, Supplier, promo_uplift_pct, avg_discount_depth_all",
    "promo_uplift_pct >= 0.40::DOUBLE AND avg_discount_depth_all <= 0.15::DOUBLE",
)

OVER_DISCOUNTED_SKUS_SQL = _top(
    "avg_discount_depth_all DESC NULLS LAST",
    20,
    "Store_Name, Item_Code, Description, Supplier, promo_uplift_pct, avg_discount_depth_all",
    "avg_discount_depth_all >= 0.25::DOUBLE AND promo_uplift_pct <= 0.10::DOUBLE",
)

PROMO_SUMMARY_BY_WEEK_SQL = f"""
WITH {_LINES},
weeks AS (
    SELECT DISTINCT Store_Name, Item_Code, date_trunc('week', day)::DATE AS week
    FROM (
        SELECT Store_Name, Item_Code, unnest(generate_series(starts_on, ends_on, INTERVAL 1 DAY)) AS day
        FROM promo_calendar WHERE Store_Name IS NOT NULL AND Item_Code IS NOT NULL
    )
),
kept AS (
    SELECT d.*, w.week
    FROM daily d JOIN weeks w
      ON w.Store_Name = d.Store_Name AND w.Item_Code = d.Item_Code
     AND w.week = date_trunc('week', d.Date_Of_Sale)
),
totals AS (
    SELECT Store_Name, Item_Code, count(DISTINCT week) AS promo_weeks,
           coalesce(avg(units) FILTER (WHERE NOT promo), 0)::DOUBLE AS baseline_units,
           coalesce(avg(units) FILTER (WHERE promo), 0)::DOUBLE AS promo_units,
           count(*) FILTER (WHERE promo) AS promo_days_count,
           count(*) FILTER (WHERE NOT promo) AS baseline_days_count
    FROM kept GROUP BY Store_Name, Item_Code
)
SELECT *, CASE WHEN baseline_units > 0 AND promo_days_count >= 2 AND baseline_days_count >= 2
                    AND promo_units <> 0
               THEN (promo_units - baseline_units) / baseline_units END AS promo_uplift_pct
FROM totals
"""

PROMO_PLAN_CHECK_SQL = f"""
WITH {_LINES},
plans AS (SELECT *, row_number() OVER () AS plan FROM promo_calendar)
SELECT any_value(c.promo_id) AS promo_id, any_value(c.Store_Name) AS Store_Name,
       any_value(c.Item_Code) AS Item_Code, any_value(c.planned_discount) AS planned_discount,
       count(DISTINCT f.Date_Of_Sale) AS sale_days,
       count(DISTINCT f.Date_Of_Sale) FILTER (WHERE f.promo_line) AS promo_days,
       avg(f.depth) AS actual_discount
FROM plans c LEFT JOIN flagged f
  ON f.Store_Name = c.Store_Name AND f.Item_Code = c.Item_Code
 AND f.Date_Of_Sale BETWEEN c.starts_on AND c.ends_on
GROUP BY c.plan
"""

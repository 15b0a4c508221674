"""Reference SQL (DuckDB dialect) for demand, list price, plan overlap and hierarchy reports."""

from __future__ import annotations

from tillscope.operators.promotions_sql import _LINES

PROMO_EPISODES_SQL = f"""
WITH {_LINES},
ended AS (
    SELECT *, coalesce(sum(CASE WHEN NOT promo THEN 1 ELSE 0 END) OVER days, 0) AS block,
           CASE WHEN date_diff('day', lag(Date_Of_Sale) OVER days, Date_Of_Sale) > 7 THEN 1 ELSE 0 END AS gap
    FROM daily WINDOW days AS (PARTITION BY Store_Name, Item_Code ORDER BY Date_Of_Sale)
),
runs AS (SELECT *, sum(gap) OVER (PARTITION BY Store_Name, Item_Code ORDER BY Date_Of_Sale) AS run FROM ended)
SELECT Store_Name, Item_Code, min(Date_Of_Sale) AS first_day, max(Date_Of_Sale) AS last_day,
       count(*) AS promo_days, sum(units) AS units
FROM runs WHERE promo GROUP BY Store_Name, Item_Code, block, run
"""

LIST_PRICE_IN_FORCE_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM pos_lines),
known AS (
    SELECT l.line_id, max(k.Date_Of_Sale) AS known_on, arg_max(k.price, k.Date_Of_Sale) AS list_price
    FROM lines l JOIN (
        SELECT Store_Name, Item_Code, Date_Of_Sale, min(RRP) AS price FROM pos_lines WHERE RRP > 0 GROUP BY ALL
    ) k ON k.Store_Name = l.Store_Name AND k.Item_Code = l.Item_Code AND k.Date_Of_Sale <= l.Date_Of_Sale
    WHERE l.RRP IS NULL OR l.RRP <= 0
    GROUP BY l.line_id
)
SELECT l.line_id, known_on, list_price,
       coalesce(l.Quantity > 0 AND l.Total_Sales / nullif(l.Quantity, 0) <= 0.9::DOUBLE * list_price, false) AS is_promo_line
FROM lines l LEFT JOIN known k ON k.line_id = l.line_id
WHERE l.RRP IS NULL OR l.RRP <= 0
"""

OVERLAPPING_PROMO_PLANS_SQL = """
SELECT a.promo_id, b.promo_id AS other_promo_id, a.Store_Name, a.Item_Code,
       greatest(a.starts_on, b.starts_on) AS overlap_from, least(a.ends_on, b.ends_on) AS overlap_to,
       date_diff('day', greatest(a.starts_on, b.starts_on), least(a.ends_on, b.ends_on)) + 1 AS overlap_days
FROM promo_calendar a JOIN promo_calendar b
  ON a.Store_Name = b.Store_Name AND a.Item_Code = b.Item_Code AND a.promo_id < b.promo_id
 AND a.starts_on <= b.ends_on AND b.starts_on <= a.ends_on AND a.starts_on <= a.ends_on AND b.starts_on <= b.ends_on
"""


def _level(names: list[str], level: int) -> str:
    shown = ", ".join(c if i < level else f"'(All)' AS {c}" for i, c in enumerate(names))
    known = " AND ".join(f"{c} IS NOT NULL" for c in names[:level])
    return f"""
SELECT {level} AS level, {shown}, count(*) AS lines, count(DISTINCT Item_Code) AS items,
       coalesce(sum(Quantity), 0) AS units, coalesce(sum(Total_Sales), 0) AS total_sales,
       coalesce(sum(Total_Sales) FILTER (WHERE promo_line), 0) AS promo_sales
FROM flagged {f"WHERE {known} GROUP BY {', '.join(names[:level])}" if level else ""}"""


_HIERARCHY = ["Category", "Department", "Sub_Department", "Section"]
SALES_BY_HIERARCHY_SQL = f"WITH {_LINES} " + " UNION ALL ".join(_level(_HIERARCHY, level) for level in range(5))

DISTINCT_ITEMS_ANY_PERIOD_SQL = """
SELECT d.Store_Name, d.Date_Of_Sale AS period_end, count(DISTINCT l.Item_Code) AS items
FROM (SELECT DISTINCT Store_Name, Date_Of_Sale FROM pos_lines WHERE Date_Of_Sale IS NOT NULL) d
JOIN pos_lines l ON l.Store_Name = d.Store_Name AND l.Date_Of_Sale BETWEEN d.Date_Of_Sale - 27 AND d.Date_Of_Sale
GROUP BY d.Store_Name, d.Date_Of_Sale
"""

ITEM_PRICE_ELASTICITY_SQL = f"""
WITH usual AS (
    SELECT * FROM pos_lines
    WHERE NOT coalesce(Quantity > 0 AND (Total_Sales / nullif(Quantity, 0) > 10 * RRP
                                         OR Total_Sales / nullif(Quantity, 0) < 0.1::DOUBLE * RRP), false)
),
{_LINES.replace("FROM pos_lines", "FROM usual")},
logs AS (SELECT Store_Name, Item_Code, ln(price) AS x, ln(units) AS y FROM daily WHERE units > 0 AND price > 0),
centred AS (
    SELECT Item_Code, x - avg(x) OVER pair AS x, y - avg(y) OVER pair AS y
    FROM logs WINDOW pair AS (PARTITION BY Store_Name, Item_Code)
)
SELECT Item_Code, count(*) AS days, CASE WHEN sum(x * x) >= 1e-9 THEN sum(x * y) / sum(x * x) END AS elasticity,
       CASE WHEN sum(x * x) >= 1e-9 AND sum(y * y) >= 1e-9 THEN sum(x * y) ^ 2 / (sum(x * x) * sum(y * y)) END AS r2
FROM centred GROUP BY Item_Code
"""

PROMO_CANNIBALISATION_SQL = f"""
WITH {_LINES},
sections AS (
    SELECT Item_Code, Section FROM pos_lines WHERE Item_Code IS NOT NULL AND Section IS NOT NULL GROUP BY Item_Code, Section
    QUALIFY row_number() OVER (PARTITION BY Item_Code ORDER BY count(*) DESC, Section) = 1
),
weeks AS (SELECT DISTINCT date_trunc('week', d)::DATE AS week FROM (
    SELECT unnest(generate_series(min(Date_Of_Sale), max(Date_Of_Sale), INTERVAL 1 DAY)) AS d FROM daily)),
sold AS (
    SELECT p.Store_Name, p.Item_Code, w.week, coalesce(sum(d.units), 0) AS units, coalesce(bool_or(d.promo), false) AS promo
    FROM (SELECT DISTINCT Store_Name, Item_Code FROM daily) p CROSS JOIN weeks w
    LEFT JOIN daily d ON d.Store_Name = p.Store_Name AND d.Item_Code = p.Item_Code AND date_trunc('week', d.Date_Of_Sale)::DATE = w.week
    GROUP BY ALL
),
stores AS (SELECT *, sum(units) OVER (PARTITION BY Store_Name, week) AS store_units FROM sold),
shares AS (
    SELECT Store_Name, Item_Code, CASE WHEN sum(store_units) > 0 THEN sum(units) / sum(store_units) ELSE 0 END AS share
    FROM stores WHERE NOT promo GROUP BY ALL
),
deviations AS (
    SELECT s.*, c.Section, s.units - coalesce(h.share, 0) * s.store_units AS deviation
    FROM stores s JOIN sections c ON c.Item_Code = s.Item_Code
    LEFT JOIN shares h ON h.Store_Name = s.Store_Name AND h.Item_Code = s.Item_Code
),
others AS (
    SELECT a.Store_Name, a.Item_Code, a.Section, a.week, a.promo, a.deviation, coalesce(sum(b.deviation), 0) AS others
    FROM deviations a LEFT JOIN deviations b
      ON b.Store_Name = a.Store_Name AND b.Section = a.Section AND b.week = a.week AND b.Item_Code <> a.Item_Code AND NOT b.promo
    GROUP BY ALL
)
SELECT Store_Name, Item_Code, Section, count(*) FILTER (WHERE promo) AS promo_weeks,
       avg(deviation) FILTER (WHERE promo) AS own_change,
       avg(others) FILTER (WHERE promo) - avg(others) FILTER (WHERE NOT promo) AS others_change
FROM others GROUP BY ALL HAVING bool_or(promo) AND bool_or(NOT promo)
"""

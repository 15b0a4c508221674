"""Reference SQL (DuckDB dialect) for the price index reports.

Self-contained statements over a ``pos_lines`` view, used by the tests as an
independent statement of ``tillscope.operators.pricing`` and the price index
analyses. The focal and peer sides are computed as separate tables and
full-outer-joined per cell. The focal supplier pattern is ``corvane``.
"""

from __future__ import annotations

_INDEX = """
lines AS (
    SELECT *, CASE WHEN Quantity > 0 THEN Total_Sales / Quantity END AS price FROM pos_lines
),
cell_prices AS (
    SELECT Store_Name, Sub_Department, Section, Supplier,
           avg(price) AS avg_price, coalesce(sum(Quantity), 0)::DOUBLE AS units
    FROM lines
    WHERE Store_Name IS NOT NULL AND Sub_Department IS NOT NULL AND Section IS NOT NULL
      AND Supplier IS NOT NULL
    GROUP BY Store_Name, Sub_Department, Section, Supplier
),
sided AS (
    SELECT *, regexp_matches(Supplier, 'corvane', 'i') AS focal FROM cell_prices
),
focal AS (
    SELECT Store_Name, Sub_Department, Section,
           CASE WHEN sum(units) > 0 AND count(*) = count(avg_price)
                THEN sum(avg_price * units) / sum(units) END AS focal_avg_price,
           sum(units) AS focal_units
    FROM sided WHERE focal GROUP BY ALL
),
peer AS (
    SELECT Store_Name, Sub_Department, Section,
           CASE WHEN sum(units) > 0 AND count(*) = count(avg_price)
                THEN sum(avg_price * units) / sum(units) END AS peer_avg_price,
           sum(units) AS peer_units
    FROM sided WHERE NOT focal GROUP BY ALL
),
idx AS (
    SELECT coalesce(f.Store_Name, p.Store_Name) AS Store_Name,
           coalesce(f.Sub_Department, p.Sub_Department) AS Sub_Department,
           coalesce(f.Section, p.Section) AS Section,
           f.focal_avg_price, f.focal_units, p.peer_avg_price, p.peer_units,
           f.focal_avg_price / nullif(p.peer_avg_price, 0) AS price_index
    FROM focal f FULL OUTER JOIN peer p
      ON f.Store_Name = p.Store_Name AND f.Sub_Department = p.Sub_Department
     AND f.Section = p.Section
),
store_means AS (
    SELECT Store_Name, avg(price_index) AS mean_price_index
    FROM idx WHERE Store_Name IS NOT NULL AND price_index IS NOT NULL
    GROUP BY Store_Name
)
"""

SUPPLIER_CELL_PRICES_SQL = f"""
WITH {_INDEX}
SELECT * FROM cell_prices
"""

FOCAL_SUPPLIERS_SQL = """
SELECT DISTINCT Supplier, regexp_matches(Supplier, 'corvane', 'i') AS is_focal
FROM pos_lines WHERE Supplier IS NOT NULL
"""

PRICE_INDEX_SQL = f"""
WITH {_INDEX}
SELECT * FROM idx
"""

PRICE_INDEX_ROLLUP_SQL = f"""
WITH {_INDEX},
f AS (
    SELECT sum(focal_avg_price * focal_units) / nullif(sum(focal_units), 0) AS v
    FROM idx WHERE focal_avg_price IS NOT NULL AND focal_units IS NOT NULL
),
p AS (
    SELECT sum(peer_avg_price * peer_units) / nullif(sum(peer_units), 0) AS v
    FROM idx WHERE peer_avg_price IS NOT NULL AND peer_units IS NOT NULL
)
SELECT (SELECT v FROM f) AS focal_avg_price_rollup, (SELECT v FROM p) AS peer_avg_price_rollup,
       (SELECT v FROM f) / nullif((SELECT v FROM p), 0) AS price_index_rollup
"""

STORE_MEAN_PRICE_INDEX_SQL = f"""
WITH {_INDEX}
SELECT (row_number() OVER (ORDER BY mean_price_index, Store_Name))::INTEGER AS rank,
       Store_Name, mean_price_index
FROM store_means
"""

PRICE_INDEX_EXTREMES_SQL = f"""
WITH {_INDEX},
low AS (
    SELECT 'lowest' AS side,
           (row_number() OVER (ORDER BY mean_price_index ASC, Store_Name))::INTEGER AS position,
           Store_Name, mean_price_index
    FROM store_means
),
high AS (
    SELECT 'highest' AS side,
           (row_number() OVER (ORDER BY mean_price_index DESC, Store_Name))::INTEGER AS position,
           Store_Name, mean_price_index
    FROM store_means
)
SELECT * FROM low WHERE position <= 5
UNION ALL
SELECT * FROM high WHERE position <= 5
"""

LIST_STORES_SQL = f"""
WITH {_INDEX}
SELECT DISTINCT Store_Name FROM idx WHERE Store_Name IS NOT NULL
"""

PRICE_INDEX_DRILLDOWN_SQL = f"""
WITH {_INDEX}
SELECT (row_number() OVER (ORDER BY price_index ASC NULLS LAST, Store_Name, Sub_Department,
                                    Section))::INTEGER AS rank,
       *
FROM idx
"""

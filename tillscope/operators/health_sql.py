"""Reference SQL (DuckDB dialect) for the data health reports.

Each constant is a self-contained statement over a ``pos_lines`` view and is
used by the tests as an independent statement of what the Spark operators in
``tillscope.operators.health`` and ``tillscope.operators.insights`` return.
It favours the plainest formulation (window counts, full recomputation) over
speed.
"""

from __future__ import annotations

# Lines with realised price, the four per-line flags and the duplicate flag.
_FLAGGED_LINES = """
lines AS (
    SELECT *, CASE WHEN Quantity > 0 THEN Total_Sales / Quantity END AS price
    FROM pos_lines
),
mode AS (
    SELECT coalesce(bool_or(Store_Name IS NULL OR Date_Of_Sale IS NULL OR Item_Code IS NULL), false)
           AS fallback
    FROM pos_lines
),
flagged AS (
    SELECT l.*,
           (Store_Name IS NULL OR Item_Code IS NULL OR Item_Barcode IS NULL OR Description IS NULL
            OR Category IS NULL OR Department IS NULL OR Sub_Department IS NULL OR Section IS NULL
            OR Quantity IS NULL OR Total_Sales IS NULL OR RRP IS NULL OR Supplier IS NULL
            OR Date_Of_Sale IS NULL OR price IS NULL) AS missing_any,
           coalesce(Quantity < 0, false) AS neg_qty,
           (RRP IS NULL OR RRP <= 0) AS bad_rrp,
           coalesce(price > 10.0::DOUBLE * RRP OR price < 0.1::DOUBLE * RRP, false) AS extreme_price,
           CASE WHEN (SELECT fallback FROM mode)
                THEN count(*) OVER (PARTITION BY Store_Name, Date_Of_Sale, Item_Barcode, Description)
                ELSE count(*) OVER (PARTITION BY Store_Name, Date_Of_Sale, Item_Code)
           END >= 2 AS dup_key,
           CASE WHEN (SELECT fallback FROM mode) THEN 'barcode_description' ELSE 'item_code' END
               AS key_mode
    FROM lines l
)
"""

LINE_QUALITY_FLAGS_SQL = f"""
WITH {_FLAGGED_LINES}
SELECT line_id, missing_any, neg_qty, bad_rrp, extreme_price, dup_key, key_mode
FROM flagged
"""

DUPLICATE_KEY_MODE_SQL = f"""
WITH {_FLAGGED_LINES}
SELECT any_value(key_mode) AS key_mode,
       count(*) FILTER (WHERE Store_Name IS NULL OR Date_Of_Sale IS NULL OR Item_Code IS NULL)::BIGINT
           AS null_key_lines,
       count(*) FILTER (WHERE dup_key)::BIGINT AS duplicate_lines
FROM flagged
"""


def _rates(group: str) -> str:
    return f"""
rates AS (
    SELECT {group},
           count(*)::BIGINT AS "rows",
           avg(missing_any::INT)::DOUBLE AS missing_rate,
           avg(dup_key::INT)::DOUBLE AS dup_rate,
           avg(neg_qty::INT)::DOUBLE AS neg_qty_rate,
           avg(bad_rrp::INT)::DOUBLE AS bad_rrp_rate,
           avg(extreme_price::INT)::DOUBLE AS extreme_price_rate
    FROM flagged
    WHERE {group} IS NOT NULL
    GROUP BY {group}
)
"""


def _dispersion(group: str) -> str:
    return f"""
item_std AS (
    SELECT {group}, Item_Code, stddev_samp(RRP) AS s
    FROM pos_lines
    WHERE {group} IS NOT NULL AND Item_Code IS NOT NULL
    GROUP BY {group}, Item_Code
    HAVING count(RRP) >= 2
),
groups AS (SELECT DISTINCT {group} FROM pos_lines WHERE {group} IS NOT NULL),
dispersion AS (
    SELECT g.{group}, avg(i.s) AS avg_rrp_std, count(i.s)::BIGINT AS items_with_std
    FROM groups g LEFT JOIN item_std i ON i.{group} = g.{group}
    GROUP BY g.{group}
)
"""


ISSUE_RATES_BY_STORE_SQL = f"""
WITH {_FLAGGED_LINES}, {_rates("Store_Name")}
SELECT * FROM rates
"""

RRP_DISPERSION_BY_STORE_SQL = f"""
WITH {_dispersion("Store_Name")}
SELECT Store_Name, avg_rrp_std, items_with_std FROM dispersion
"""

RRP_DISPERSION_BY_SUPPLIER_SQL = f"""
WITH {_dispersion("Supplier")}
SELECT Supplier, avg_rrp_std, items_with_std FROM dispersion
"""


def _health(group: str) -> str:
    return f"""
WITH {_FLAGGED_LINES}, {_rates(group)}, {_dispersion(group)},
joined AS (
    SELECT r.*, d.avg_rrp_std FROM rates r LEFT JOIN dispersion d ON d.{group} = r.{group}
),
bounds AS (
    SELECT count(avg_rrp_std) AS n, min(avg_rrp_std) AS lo, max(avg_rrp_std) AS hi FROM joined
),
scored AS (
    SELECT j.*,
           1.0::DOUBLE - missing_rate AS score_completeness,
           1.0::DOUBLE - dup_rate AS score_uniqueness,
           1.0::DOUBLE - greatest(neg_qty_rate, bad_rrp_rate, extreme_price_rate) AS score_validity,
           CASE WHEN (SELECT n FROM bounds) <= 1 THEN 1.0::DOUBLE
                ELSE 1.0::DOUBLE - (avg_rrp_std - (SELECT lo FROM bounds))
                     / nullif((SELECT hi FROM bounds) - (SELECT lo FROM bounds), 0) END
               AS score_consistency
    FROM joined j
)
SELECT {group}, "rows",
       round_even(missing_rate * 1e4, 0) / 1e4 AS missing_rate,
       round_even(dup_rate * 1e4, 0) / 1e4 AS dup_rate,
       round_even(neg_qty_rate * 1e4, 0) / 1e4 AS neg_qty_rate,
       round_even(bad_rrp_rate * 1e4, 0) / 1e4 AS bad_rrp_rate,
       round_even(extreme_price_rate * 1e4, 0) / 1e4 AS extreme_price_rate,
       score_completeness, score_uniqueness, score_validity, avg_rrp_std, score_consistency,
       round_even((score_completeness * 0.30::DOUBLE + score_uniqueness * 0.30::DOUBLE
                   + score_validity * 0.25::DOUBLE + score_consistency * 0.15::DOUBLE)
                  * 100 * 1e4, 0) / 1e4 AS data_health_score
FROM scored
"""


HEALTH_BY_STORE_SQL = _health("Store_Name")
HEALTH_BY_SUPPLIER_SQL = _health("Supplier")

_UNRELIABLE_70 = """
(coalesce(data_health_score < 70, false)
 OR greatest(missing_rate, dup_rate, neg_qty_rate, bad_rrp_rate, extreme_price_rate) > 0.10::DOUBLE)
"""

WORST_STORES_SQL = f"""
SELECT * FROM (
    SELECT (row_number() OVER (ORDER BY data_health_score ASC NULLS LAST, Store_Name))::INTEGER
               AS rank, *
    FROM ({HEALTH_BY_STORE_SQL})
) WHERE rank <= 10
"""

RANK_SUPPLIERS_BY_HEALTH_SQL = f"""
SELECT (row_number() OVER (ORDER BY data_health_score ASC NULLS LAST, Supplier))::INTEGER AS rank, *
FROM ({HEALTH_BY_SUPPLIER_SQL})
"""

FLAG_UNRELIABLE_STORES_SQL = f"""
SELECT (row_number() OVER (ORDER BY data_health_score ASC NULLS LAST, Store_Name))::INTEGER AS rank,
       *, {_UNRELIABLE_70} AS unreliable
FROM ({HEALTH_BY_STORE_SQL})
"""

UNRELIABLE_STORES_SQL = f"""
SELECT * FROM (
    SELECT (row_number() OVER (ORDER BY data_health_score ASC NULLS LAST, Store_Name))::INTEGER
               AS rank,
           Store_Name, data_health_score, missing_rate, dup_rate, neg_qty_rate, bad_rrp_rate,
           extreme_price_rate
    FROM ({HEALTH_BY_STORE_SQL})
    WHERE coalesce(data_health_score < 50, false)
       OR greatest(missing_rate, dup_rate, neg_qty_rate, bad_rrp_rate, extreme_price_rate) > 0.50::DOUBLE
) WHERE rank <= 10
"""

HEALTH_KPIS_SQL = f"""
SELECT quantile_cont(data_health_score, 0.5) AS median_score,
       count(*) FILTER (WHERE {_UNRELIABLE_70})::BIGINT AS unreliable_stores
FROM ({HEALTH_BY_STORE_SQL})
"""

_METRICS = [
    "missing_rate",
    "dup_rate",
    "neg_qty_rate",
    "bad_rrp_rate",
    "extreme_price_rate",
    "data_health_score",
]
_METRIC_PAIRS = ", ".join(f"('{x}', '{y}')" for x in _METRICS for y in _METRICS)

HEALTH_METRIC_CORRELATION_SQL = f"""
WITH h AS ({HEALTH_BY_STORE_SQL}),
long AS (
    SELECT Store_Name, metric, value
    FROM h UNPIVOT (value FOR metric IN (missing_rate, dup_rate, neg_qty_rate, bad_rrp_rate,
                                         extreme_price_rate, data_health_score))
),
pairs AS (
    SELECT * FROM (VALUES {_METRIC_PAIRS}) t(metric_x, metric_y)
),
points AS (
    SELECT p.metric_x, p.metric_y, a.value AS x, b.value AS y
    FROM pairs p
    JOIN long a ON a.metric = p.metric_x
    JOIN long b ON b.metric = p.metric_y AND b.Store_Name = a.Store_Name
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
),
stats AS (
    SELECT metric_x, metric_y, count(*) AS n, avg(x) AS mx, avg(y) AS my FROM points GROUP BY ALL
),
moments AS (
    SELECT p.metric_x, p.metric_y, s.n,
           sum((x - mx) * (y - my)) AS sxy, sum((x - mx) * (x - mx)) AS sxx,
           sum((y - my) * (y - my)) AS syy
    FROM points p JOIN stats s USING (metric_x, metric_y)
    GROUP BY ALL
)
SELECT p.metric_x, p.metric_y,
       CASE WHEN m.n >= 2 AND m.sxx > 0 AND m.syy > 0 THEN m.sxy / sqrt(m.sxx * m.syy) END
           AS correlation
FROM pairs p LEFT JOIN moments m USING (metric_x, metric_y)
"""

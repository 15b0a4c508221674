"""Reference SQL (DuckDB dialect) for the exact profile reports.

Self-contained statements over a ``pos_lines`` view, used by the tests as an
independent statement of ``tillscope.operators.profile``. Moments are
computed in two passes (mean first, then central powers). The approximate
variants have no exact statement and are checked against these bounds in the
tests instead.
"""

from __future__ import annotations

from tillscope.schema import LINE_COLUMNS, NUMERIC_COLUMNS, SALE_DATE, TEXT_COLUMNS

_LINES = """
lines AS (
    SELECT Store_Name, Item_Code, Item_Barcode, Description, Category, Department, Sub_Department,
           Section, Quantity, Total_Sales, RRP, Supplier, Date_Of_Sale,
           CASE WHEN Quantity > 0 THEN Total_Sales / Quantity END AS realised_unit_price
    FROM pos_lines
)
"""

_MISSING = " + ".join(f'count(*) FILTER (WHERE "{name}" IS NULL)' for name, _ in LINE_COLUMNS)

PROFILE_OVERVIEW_SQL = f"""
WITH {_LINES}
SELECT count(*)::BIGINT AS n_rows, {len(LINE_COLUMNS)}::INTEGER AS n_columns,
       ({_MISSING})::BIGINT AS missing_cells,
       ({_MISSING})::DOUBLE / nullif(count(*) * {len(LINE_COLUMNS)}, 0) AS missing_share
FROM lines
"""

_COLUMN_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, '{kind}' AS data_type, count("{name}")::BIGINT AS non_null,
       (count(*) - count("{name}"))::BIGINT AS missing,
       count(DISTINCT "{name}")::BIGINT AS distinct_values FROM lines"""
    for name, kind in LINE_COLUMNS
)

PROFILE_COLUMNS_SQL = f"""
WITH {_LINES}
{_COLUMN_ROWS}
"""


def _numeric_row(name: str) -> str:
    return f"""
SELECT '{name}' AS column_name,
       min(v) AS min, max(v) AS max, sum(v) AS sum, avg(v) AS mean, stddev_samp(v) AS std,
       quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.50) AS p50,
       quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95,
       CASE WHEN avg((v - m) ^ 2) > 0 THEN avg((v - m) ^ 3) / avg((v - m) ^ 2) ^ 1.5 END AS skewness,
       CASE WHEN avg((v - m) ^ 2) > 0 THEN avg((v - m) ^ 4) / avg((v - m) ^ 2) ^ 2 - 3 END AS kurtosis,
       count(*) FILTER (WHERE v = 0)::BIGINT AS zeros,
       count(*) FILTER (WHERE v < 0)::BIGINT AS negatives
FROM (SELECT "{name}" AS v, avg("{name}") OVER () AS m FROM lines) WHERE v IS NOT NULL
"""


PROFILE_NUMERIC_SQL = f"""
WITH {_LINES}
{"UNION ALL".join(_numeric_row(n) for n in NUMERIC_COLUMNS)}
"""

_TEXT_VALUES = "\nUNION ALL\n".join(
    [f"""SELECT '{n}' AS column_name, "{n}" AS value FROM lines""" for n in TEXT_COLUMNS]
    + [f"""SELECT '{SALE_DATE}', strftime("{SALE_DATE}", '%Y-%m-%d') FROM lines"""]
)

PROFILE_TOP_VALUES_SQL = f"""
WITH {_LINES},
vals AS ({_TEXT_VALUES}),
counts AS (
    SELECT column_name, value, count(*)::BIGINT AS count FROM vals WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, rank, value, count FROM (
    SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC))::INTEGER
              AS rank
    FROM counts
) WHERE rank <= 10
"""

_NUMERIC_VALUES = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS column_name, "{n}" AS v FROM lines WHERE "{n}" IS NOT NULL"""
    for n in NUMERIC_COLUMNS
)

PROFILE_HISTOGRAM_SQL = f"""
WITH {_LINES},
vals AS ({_NUMERIC_VALUES}),
bounds AS (
    SELECT column_name, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 10.0 AS w
    FROM vals GROUP BY column_name
),
bins AS (SELECT *, unnest(range(1, 11)) AS i FROM bounds),
grid AS (
    SELECT column_name, lo, hi, w, i AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper
    FROM bins
)
SELECT g.column_name, g.bin::INTEGER AS bin, g.lower, g.upper,
       count(v.v)::BIGINT AS count
FROM grid g LEFT JOIN vals v
  ON v.column_name = g.column_name
 AND CASE WHEN g.w = 0 THEN g.bin = 1
          ELSE (v.v >= g.lower AND v.v < g.upper) OR (g.bin = 10 AND v.v = g.hi) END
GROUP BY g.column_name, g.bin, g.lower, g.upper
"""

_LENGTH_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS column_name, min(length("{n}"))::BIGINT AS min_length,
       avg(length("{n}"))::DOUBLE AS mean_length, max(length("{n}"))::BIGINT AS max_length,
       NULL::DATE AS first_date, NULL::DATE AS last_date FROM lines"""
    for n in TEXT_COLUMNS
)

PROFILE_TEXT_AND_DATES_SQL = f"""
WITH {_LINES}
{_LENGTH_ROWS}
UNION ALL
SELECT '{SALE_DATE}', NULL::BIGINT, NULL::DOUBLE, NULL::BIGINT, min("{SALE_DATE}"), max("{SALE_DATE}")
FROM lines
"""

PROFILE_ALERTS_SQL = f"""
WITH {_LINES},
cols AS ({_COLUMN_ROWS}),
nums AS ({"UNION ALL".join(_numeric_row(n) for n in NUMERIC_COLUMNS)})
SELECT column_name, 'constant' AS alert, distinct_values::DOUBLE AS value
FROM cols WHERE distinct_values <= 1
UNION ALL
SELECT column_name, 'unique', 1.0::DOUBLE FROM cols WHERE distinct_values = non_null + missing
UNION ALL
SELECT column_name, 'missing', missing::DOUBLE / (non_null + missing)
FROM cols WHERE non_null + missing > 0 AND missing::DOUBLE / (non_null + missing) >= 0.5
UNION ALL
SELECT n.column_name, 'zeros', n.zeros::DOUBLE / c.non_null
FROM nums n JOIN cols c USING (column_name)
WHERE c.non_null > 0 AND n.zeros::DOUBLE / c.non_null >= 0.5
"""

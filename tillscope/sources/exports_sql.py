"""Reference SQL (DuckDB dialect) for loading raw store exports.

Self-contained statements over ``export_files`` and ``export_rows`` views,
used by the tests as an independent statement of
``tillscope.sources.exports``. Header resolution is spelled out alias by alias.
"""

from __future__ import annotations

from tillscope.functions.parsing import NULL_TOKENS, NUMBER_PATTERN
from tillscope.schema import HEADER_ALIASES, SOURCE_COLUMNS, SUPPORTED_EXTENSIONS

_EXT = (
    "lower(regexp_extract(regexp_replace(regexp_extract(file_name, '([^/\\\\]*)$', 1), '^\\.+', ''),"
    " '\\.([^.]*)$', 1))"
)
_SUPPORTED = ", ".join(f"'{e}'" for e in SUPPORTED_EXTENSIONS)


def _position(canonical: str) -> str:
    found = ", ".join(
        f"nullif(coalesce(list_position(clean, '{alias}'), 0), 0)" for alias in HEADER_ALIASES[canonical]
    )
    return f"coalesce({found})::INTEGER AS \"p_{canonical}\""


_FILES = f"""
accepted AS (
    SELECT *, list_transform(header, lambda h: replace(replace(regexp_replace(h, '^\\s+|\\s+$', '', 'g'),
                                                          ' ', '_'), '-', '_')) AS clean
    FROM export_files
    WHERE {_EXT} IN ({_SUPPORTED})
),
positions AS (
    SELECT file_id, header, {", ".join(_position(c) for c in HEADER_ALIASES)}
    FROM accepted
)
"""

_MAPPING_ROWS = "\nUNION ALL\n".join(
    f"""SELECT file_id, '{c}' AS canonical_column, header["p_{c}"] AS source_header,
       "p_{c}" AS source_position FROM positions"""
    for c in HEADER_ALIASES
)

MAP_EXPORT_HEADERS_SQL = f"""
WITH {_FILES}
{_MAPPING_ROWS}
"""

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _raw(c: str) -> str:
    return (
        f"CASE WHEN fields[p.\"p_{c}\"] IN ({_TOKENS}) THEN NULL ELSE fields[p.\"p_{c}\"] END"
        f" AS \"{c}\""
    )


def _parsed(c: str, kind: str) -> str:
    if kind == "double":
        return (
            f"CASE WHEN regexp_full_match(\"{c}\", '{NUMBER_PATTERN}') "
            f"THEN TRY_CAST(\"{c}\" AS DOUBLE) END"
        )
    if kind == "date":
        return (
            f"CASE WHEN regexp_full_match(\"{c}\", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime(\"{c}\", '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match(\"{c}\", "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime(\"{c}\", '%Y-%m-%d %H:%M:%S')::DATE "
            f"WHEN regexp_full_match(\"{c}\", '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime(\"{c}\", '%m/%d/%Y')::DATE END"
        )
    return f'"{c}"'


_RAW = f"""
raw AS (
    SELECT r.file_id, r.row_no, {", ".join(f'p."p_{c}"' for c in HEADER_ALIASES)},
           {", ".join(_raw(c) for c in HEADER_ALIASES)}
    FROM export_rows r JOIN positions p ON p.file_id = r.file_id
)
"""

_TYPED = ", ".join(f'{_parsed(c, k)} AS "{c}"' for c, k in SOURCE_COLUMNS)

LOAD_EXPORTS_SQL = f"""
WITH {_FILES}, {_RAW},
typed AS (SELECT file_id, row_no, {_TYPED} FROM raw)
SELECT *, CASE WHEN Quantity > 0 THEN Total_Sales / Quantity END AS realised_unit_price FROM typed
"""

_CHECK_ROWS = "\nUNION ALL\n".join(
    f"""SELECT file_id, '{c}' AS canonical_column, "p_{c}" AS pos,
       ("{c}" IS NOT NULL) AS present, ("{c}" IS NOT NULL AND {_parsed(c, k)} IS NULL) AS failed
FROM raw"""
    for c, k in SOURCE_COLUMNS
    if k != "string"
)
_TYPED_NAMES = ", ".join(f"'{c}'" for c, k in SOURCE_COLUMNS if k != "string")

EXPORT_PARSE_REPORT_SQL = f"""
WITH {_FILES}, {_RAW},
checks AS ({_CHECK_ROWS}),
counts AS (
    SELECT file_id, canonical_column,
           count(*) FILTER (WHERE present)::BIGINT AS non_null_raw,
           count(*) FILTER (WHERE failed)::BIGINT AS unparsed
    FROM checks GROUP BY ALL
),
grid AS ({_MAPPING_ROWS})
SELECT g.file_id, g.canonical_column,
       coalesce(c.non_null_raw, 0)::BIGINT AS non_null_raw, coalesce(c.unparsed, 0)::BIGINT AS unparsed
FROM grid g LEFT JOIN counts c USING (file_id, canonical_column)
WHERE g.canonical_column IN ({_TYPED_NAMES}) AND g.source_position IS NOT NULL
"""

REJECTED_EXPORT_FILES_SQL = f"""
SELECT file_id, file_name, received_at, {_EXT} AS extension
FROM export_files
WHERE {_EXT} NOT IN ({_SUPPORTED})
"""

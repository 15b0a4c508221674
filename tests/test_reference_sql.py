"""Every report with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import importlib

import pytest
from compare import compare_frames, duckdb_result
from conftest import table_folders

from tillscope.plans import catalog

SQL_MODULES = [
    "tillscope.operators.cleaning_sql",
    "tillscope.operators.demand_sql",
    "tillscope.operators.health_sql",
    "tillscope.operators.promotions_sql",
    "tillscope.operators.pricing_sql",
    "tillscope.operators.profile_sql",
    "tillscope.sources.exports_sql",
    "tillscope.sources.pos_sql",
    "tillscope.plans.jobs_sql",
]


def reference_statements() -> dict[str, str]:
    found = {}
    for name in SQL_MODULES:
        module = importlib.import_module(name)
        for constant, sql in vars(module).items():
            if constant.endswith("_SQL") and not constant.startswith("_"):
                found[constant[: -len("_SQL")].lower()] = sql
    return found


STATEMENTS = reference_statements()


def test_every_statement_names_a_report():
    assert set(STATEMENTS) <= {n for n in dir(catalog) if not n.startswith("_")}
    assert len(STATEMENTS) >= 50


@pytest.mark.parametrize("folder", table_folders(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("report", sorted(STATEMENTS))
def test_report_matches_reference_sql(spark, report, folder):
    actual = getattr(catalog, report)(spark, folder).toPandas()
    expected = duckdb_result(STATEMENTS[report], folder)
    problems = compare_frames(actual, expected)
    assert not problems, "\n".join(problems)

"""Every operator accepts an empty line table and returns an empty (or one-row) result."""

from __future__ import annotations

from tillscope.operators import health, insights, pricing, profile, promotions
from tillscope.schema import SOURCE_COLUMNS
from tillscope.sources.pos import normalise_lines


def test_operators_on_an_empty_table(spark):
    schema = ", ".join(f"`{n}` {k}" for n, k in SOURCE_COLUMNS)
    lines = normalise_lines(spark.createDataFrame([], schema))
    store_health = health.health_by_store(lines)
    summary = promotions.promo_summary(lines)
    index = pricing.price_index(lines, "acme")
    empty = [
        store_health,
        health.health_by_supplier(lines),
        health.line_quality_flags(lines),
        summary,
        promotions.line_promo_flags(lines, promotions.pair_totals(promotions.day_totals(lines))),
        index,
        insights.worst_stores(store_health),
        insights.flag_unreliable(store_health),
        insights.top_uplift(summary),
        insights.price_index_drilldown(index),
        profile.profile_top_values(lines),
        profile.profile_histogram(lines),
    ]
    for df in empty:
        assert df.count() == 0
    assert pricing.price_index_rollup(index).count() == 1
    assert health.duplicate_key_mode(lines).first().duplicate_lines == 0
    numeric = profile.profile_numeric(lines).collect()
    assert len(numeric) == 4 and all(r.min is None for r in numeric)

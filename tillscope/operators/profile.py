"""Column profile of the line table, as small result tables.

Each statistic is a built-in aggregate evaluated in one pass with partial
aggregation; wide results are turned into one row per column by ``unpivot`` or
by exploding an array of structs built from a single aggregate row.

Exact distinct counts are deduplicated by a shuffle on the value. Exact
quantiles are found by counting passes that narrow them down, so only values
close to one are shuffled and sorted. The ``approx`` variants use sketches of
fixed size and are the cheaper choice for very large tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.quantiles import exact_quantiles
from tillscope.schema import LINE_COLUMNS, NUMERIC_COLUMNS, SALE_DATE, TEXT_COLUMNS

QUANTILES = [0.05, 0.25, 0.50, 0.75, 0.95]
QUANTILE_NAMES = ["p05", "p25", "p50", "p75", "p95"]
# Sketches of approximate distinct counts keep this many values, as a power of two: counts up to it are exact, the
# standard error of larger ones is 1.1%, so that an error of 5% is more than four standard errors away.
SKETCH_VALUES_LOG2 = 13
# Rank error of approximate quantiles is about n / accuracy.
QUANTILE_ACCURACY = 10000


def _explode_rows(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def profile_overview(lines: DataFrame) -> DataFrame:
    """One row: rows, columns, missing cells and their share of all cells."""
    names = [n for n, _ in LINE_COLUMNS]
    missing = sum((F.count_if(F.col(n).isNull()) for n in names), F.lit(0))
    width = len(names)
    return lines.agg(
        F.count(F.lit(1)).alias("n_rows"), missing.cast("bigint").alias("missing_cells")
    ).select(
        "n_rows",
        F.lit(width).cast("int").alias("n_columns"),
        "missing_cells",
        F.try_divide(F.col("missing_cells").cast("double"), F.col("n_rows") * width).alias(
            "missing_share"
        ),
    )


def _columns_table(lines: DataFrame, distinct: dict[str, Column]) -> DataFrame:
    names = [n for n, _ in LINE_COLUMNS]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, n in enumerate(names):
        aggs += [F.count(n).alias(f"nn{i}"), distinct[n].alias(f"d{i}")]
    one_row = lines.agg(*aggs)
    structs = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.lit(kind).alias("data_type"),
            F.col(f"nn{i}").cast("bigint").alias("non_null"),
            (F.col("_rows") - F.col(f"nn{i}")).cast("bigint").alias("missing"),
            F.col(f"d{i}").cast("bigint").alias("distinct_values"),
        )
        for i, (n, kind) in enumerate(LINE_COLUMNS)
    ]
    return _explode_rows(one_row, structs)


def _as_text(name: str, kind: str) -> Column:
    """The values of a column as text, one text for each value.

    Doubles have 0.0 added first so that -0.0 and 0.0 are one value, as in a grouping.
    """
    column = F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)
    return column.cast("string")


def _exact_distinct_counts(lines: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column, one row per column.

    Values are unpivoted to (column, text) pairs, deduplicated by a shuffle
    on the pair (with map-side deduplication) and counted per column.
    """
    names = [n for n, _ in LINE_COLUMNS]
    texts = lines.select(*[_as_text(n, k).alias(n) for n, k in LINE_COLUMNS])
    pairs = texts.unpivot([], names, "column_name", "value").where(F.col("value").isNotNull())
    return pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("_distinct"))


def profile_columns(lines: DataFrame) -> DataFrame:
    """Per column: type, non-null, missing and exact distinct counts."""
    counts = _columns_table(lines, {n: F.lit(0) for n, _ in LINE_COLUMNS})
    distinct = _exact_distinct_counts(lines)
    joined = counts.join(distinct, "column_name", "left")
    return joined.select(
        "column_name",
        "data_type",
        "non_null",
        "missing",
        F.coalesce(F.col("_distinct"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def profile_columns_approx(lines: DataFrame) -> DataFrame:
    """As ``profile_columns``, with distinct counts from theta sketches of fixed size, in one pass.

    Columns with up to ``2 ** SKETCH_VALUES_LOG2`` different values are counted exactly.
    """
    sketches = {n: F.theta_sketch_agg(_as_text(n, kind), F.lit(SKETCH_VALUES_LOG2)) for n, kind in LINE_COLUMNS}
    return _columns_table(lines, {n: F.coalesce(F.theta_sketch_estimate(s), F.lit(0)) for n, s in sketches.items()})


def _numeric_aggs(name: str, i: int, approx: bool) -> list[Column]:
    c = F.col(name)
    if approx:
        quantiles = F.percentile_approx(c, QUANTILES, QUANTILE_ACCURACY)
    else:
        quantiles = F.lit(None).cast("array<double>")
    return [
        F.min(c).alias(f"min{i}"),
        F.max(c).alias(f"max{i}"),
        F.sum(c).alias(f"sum{i}"),
        F.avg(c).alias(f"mean{i}"),
        F.stddev_samp(c).alias(f"std{i}"),
        quantiles.alias(f"q{i}"),
        F.skewness(c).alias(f"skew{i}"),
        F.kurtosis(c).alias(f"kurt{i}"),
        F.var_pop(c).alias(f"m2{i}"),
        F.count_if(c == 0).alias(f"zeros{i}"),
        F.count_if(c < 0).alias(f"neg{i}"),
    ]


def _profile_numeric(lines: DataFrame, approx: bool) -> DataFrame:
    aggs = [a for i, n in enumerate(NUMERIC_COLUMNS) for a in _numeric_aggs(n, i, approx)]
    one_row = lines.agg(*aggs)
    structs = []
    for i, n in enumerate(NUMERIC_COLUMNS):
        spread = F.col(f"m2{i}") > 0
        fields = [
            F.lit(n).alias("column_name"),
            F.col(f"min{i}").cast("double").alias("min"),
            F.col(f"max{i}").cast("double").alias("max"),
            F.col(f"sum{i}").cast("double").alias("sum"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"),
            F.col(f"q{i}").alias("quantiles"),
            F.when(spread, F.col(f"skew{i}")).alias("skewness"),
            F.when(spread, F.col(f"kurt{i}")).alias("kurtosis"),
            F.col(f"zeros{i}").cast("bigint").alias("zeros"),
            F.col(f"neg{i}").cast("bigint").alias("negatives"),
        ]
        structs.append(F.struct(*fields))
    stats = _explode_rows(one_row, structs)
    if not approx:
        exact = exact_quantiles(lines, NUMERIC_COLUMNS, QUANTILES)
        stats = stats.drop("quantiles").join(exact, "column_name", "left")
    quantile_columns = [
        F.col("quantiles")[j].cast("double").alias(qn) for j, qn in enumerate(QUANTILE_NAMES)
    ]
    return stats.select(
        "column_name", "min", "max", "sum", "mean", "std", *quantile_columns,
        "skewness", "kurtosis", "zeros", "negatives",
    )


def profile_numeric(lines: DataFrame) -> DataFrame:
    """Per numeric column: range, sum, mean, deviation, exact quantiles, moments, zeros, negatives.

    Quantiles interpolate linearly between order statistics at rank q*(n-1)
    and are found by narrowing them down (see ``exact_quantiles``);
    skewness and kurtosis (excess) use population central moments.
    """
    return _profile_numeric(lines, approx=False)


def profile_numeric_approx(lines: DataFrame) -> DataFrame:
    """As ``profile_numeric`` with sketch-based quantiles (rank error about n/10000)."""
    return _profile_numeric(lines, approx=True)


def _long_values(lines: DataFrame, names: list[str], value_type: str) -> DataFrame:
    typed = lines.select(*[F.col(n).cast(value_type).alias(n) for n in names])
    return typed.unpivot([], names, "column_name", "value").where(F.col("value").isNotNull())


def profile_top_values(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each text column and of the sale date.

    Ties go by value in code point order. The row-number filter is planned as
    a per-task top-k before the shuffle, so each column's long tail never
    reaches a single task.
    """
    values = _long_values(lines, TEXT_COLUMNS + [SALE_DATE], "string")
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("column_name", "rank", "value", "count")


def profile_histogram(lines: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of each numeric column with values.

    Bin i covers [min + (i-1)w, min + iw), the last bin also holds the
    maximum; a constant column puts everything in bin 1. The per-column bounds
    table has one row per numeric column, so joining it to the values is a
    broadcast of a fixed, tiny size.
    """
    values = _long_values(lines, NUMERIC_COLUMNS, "double")
    bounds = values.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def lower(i: Column) -> Column:
        return F.col("lo") + (i - 1) * F.col("w")

    def upper(i: Column) -> Column:
        return F.col("lo") + i * F.col("w")

    v = F.col("value")
    guess = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.greatest(F.floor((v - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(1)), F.lit(bins))
    )
    placed = values.join(F.broadcast(bounds), "column_name").withColumn("_g", guess)
    g = F.col("_g")
    fixed = (
        F.when(F.col("w") == 0, g)
        .when((g > 1) & (v < lower(g)), g - 1)
        .when((g < bins) & (v >= upper(g)), g + 1)
        .otherwise(g)
    )
    counts = placed.groupBy("column_name", fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    b = F.col("bin")
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        b.cast("int").alias("bin"),
        lower(b).alias("lower"),
        upper(b).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def profile_text_and_dates(lines: DataFrame) -> DataFrame:
    """Text length range per text column, and first and last sale date."""
    aggs = []
    for i, n in enumerate(TEXT_COLUMNS):
        length = F.length(F.col(n))
        aggs += [F.min(length).alias(f"mn{i}"), F.avg(length).alias(f"av{i}"), F.max(length).alias(f"mx{i}")]
    aggs += [F.min(SALE_DATE).alias("first"), F.max(SALE_DATE).alias("last")]
    one_row = lines.agg(*aggs)
    null_date = F.lit(None).cast("date")
    structs = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(f"mn{i}").cast("bigint").alias("min_length"),
            F.col(f"av{i}").cast("double").alias("mean_length"),
            F.col(f"mx{i}").cast("bigint").alias("max_length"),
            null_date.alias("first_date"),
            null_date.alias("last_date"),
        )
        for i, n in enumerate(TEXT_COLUMNS)
    ]
    structs.append(
        F.struct(
            F.lit(SALE_DATE).alias("column_name"),
            F.lit(None).cast("bigint").alias("min_length"),
            F.lit(None).cast("double").alias("mean_length"),
            F.lit(None).cast("bigint").alias("max_length"),
            F.col("first").alias("first_date"),
            F.col("last").alias("last_date"),
        )
    )
    return _explode_rows(one_row, structs)


def zero_counts(lines: DataFrame) -> DataFrame:
    """(column_name, zeros) for every numeric column with values."""
    values = _long_values(lines, NUMERIC_COLUMNS, "double")
    return values.groupBy("column_name").agg(F.count_if(F.col("value") == 0).alias("zeros"))


def profile_alerts(columns: DataFrame, numeric: DataFrame) -> DataFrame:
    """Columns that are constant, unique, largely missing or largely zero.

    Of ``numeric`` only the number of zeros is used, so ``zero_counts`` does
    where the numeric profile isn't needed otherwise.
    """
    distinct, rows = F.col("distinct_values"), F.col("non_null") + F.col("missing")
    missing_share = F.try_divide(F.col("missing").cast("double"), rows)
    zero_share = F.try_divide(F.col("zeros").cast("double"), F.col("non_null"))
    alerts = {
        "constant": (distinct <= 1, distinct.cast("double")),
        "unique": (distinct == rows, F.lit(1.0)),
        "missing": (missing_share >= 0.5, missing_share),
        "zeros": (zero_share >= 0.5, zero_share),
    }
    found = [
        F.when(raised, F.struct(F.lit(alert).alias("alert"), value.alias("value")))
        for alert, (raised, value) in alerts.items()
    ]
    known = columns.join(numeric.select("column_name", "zeros"), "column_name", "left")
    return known.select("column_name", F.inline(F.array_compact(F.array(*found))))

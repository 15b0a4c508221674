"""Command line: load a line export and write KPI, health, promotion, pricing or profile tables.

    python -m tillscope run-all --lines PATH --out DIR --focal PATTERN
    python -m tillscope health  --lines PATH --out DIR
    python -m tillscope promos  --lines PATH --out DIR
    python -m tillscope pricing --lines PATH --out DIR --focal PATTERN
    python -m tillscope profile --lines PATH --out DIR

PATH may be a CSV, text, Parquet or workbook file or folder; ``--format``
overrides the extension. Prints one line per written table with its row count.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillscope.plans import jobs
from tillscope.sources.files import detect_format, load_sales


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tillscope", description=__doc__.splitlines()[0])
    parser.add_argument("stage", choices=["run-all", "health", "promos", "pricing", "profile"])
    parser.add_argument("--lines", required=True, help="line export file or folder")
    parser.add_argument("--out", required=True, help="output folder for the result tables")
    parser.add_argument("--format", choices=["csv", "parquet", "workbook"], default=None)
    parser.add_argument("--focal", default=None, help="focal supplier name pattern (regex, case ignored)")
    parser.add_argument("--discount-threshold", type=float, default=0.10)
    parser.add_argument("--promo-min-days", type=int, default=2)
    parser.add_argument("--extreme-price-factor", type=float, default=10.0)
    parser.add_argument("--save-parquet", action="store_true", help="also write Parquet copies")
    args = parser.parse_args(argv)
    if args.stage in ("run-all", "pricing") and not args.focal:
        parser.error("--focal is required for this stage")
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"tillscope-{args.stage}").getOrCreate()
    lines = load_sales(spark, args.lines, args.format)
    # Text and workbook exports are parsed once and kept as Parquet for all stages.
    parsed = (args.format or detect_format(args.lines)) != "parquet"
    if args.stage == "run-all":
        written = jobs.run_all_kpis(
            spark, lines, args.out, args.focal, args.discount_threshold, args.promo_min_days,
            args.extreme_price_factor, args.save_parquet, parsed,
        )
    elif args.stage == "health":
        written = jobs.data_quality_job(
            spark, lines, args.out, args.extreme_price_factor, args.save_parquet, parsed
        )
    elif args.stage == "promos":
        written = jobs.promos_job(
            spark, lines, args.out, args.discount_threshold, args.promo_min_days, args.save_parquet,
            parsed,
        )
    elif args.stage == "pricing":
        written = jobs.pricing_job(spark, lines, args.out, args.focal, args.save_parquet, parsed)
    else:
        written = jobs.profile_job(spark, lines, args.out, parsed)
    for row in written.collect():
        print(f"{row.table_name}\t{row.row_count}")


if __name__ == "__main__":
    main()

"""Command line for the monthly run.

    spark-submit --conf spark.checkpoint.dir=<shared folder> -m segmenta \\
        --registry <folder> --out <folder> --as-of 2024-10-20 [--plans <planos parquet>]

or ``python -m segmenta ...`` with a local session. Prints the rows written per
report and plan.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from segmenta.plans.monthly_run import run_plan_reports
from segmenta.session import RECOMMENDED_CONF
from segmenta.sources.registry import load_registry, read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="segmenta", description="Write the monthly plan reports.")
    parser.add_argument("--registry", required=True, help="folder with one Parquet dataset per table")
    parser.add_argument("--out", required=True, help="folder that receives the four report folders")
    parser.add_argument("--as-of", default=dt.date.today().isoformat(), help="run date, yyyy-MM-dd")
    parser.add_argument("--plans", help="plan definitions to run instead of the registry's planos")
    parser.add_argument("--snapshots", help="folder of published statuses, kept between runs (default: <out>/snapshots)")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName("segmenta-monthly-run")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    reg = load_registry(spark, args.registry)
    planos = read_table(spark, args.plans, "planos") if args.plans else None
    written = run_plan_reports(reg, args.out, args.as_of, planos=planos,
                               snapshot_store=args.snapshots or f"{args.out}/snapshots")
    written.orderBy("report", "nome_plano").show(written.count(), truncate=False)


if __name__ == "__main__":
    main()

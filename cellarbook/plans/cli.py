"""Command line for spark-submit.

    spark-submit --py-files cellarbook.zip cellarbook/plans/cli.py reconcile \\
        --data /data/2026-12 --tables hdfs:///catalog/tables \\
        --publish hdfs:///catalog/deliverables --run-tag 2026-12 --expect-total 70568.60

    spark-submit ... cellarbook/plans/cli.py job top_revenue --data /data/2026-12 [--out PATH]

``reconcile`` runs the whole monthly job and exits non-zero when a blocking
check fails (nothing is published then).  ``job`` runs one function of
``cellarbook.plans.runs`` and prints its rows, or writes them as Parquet to
``--out`` (a new folder).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from cellarbook.config import RECOMMENDED_CONF


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("cellarbook").config("spark.ui.enabled", "false")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cellarbook")
    sub = parser.add_subparsers(dest="command", required=True)
    rec = sub.add_parser("reconcile", help="run the whole monthly reconciliation")
    rec.add_argument("--data", required=True, help="folder with erp_products, sku_links, web_posts .parquet")
    rec.add_argument("--tables", required=True, help="root folder of the stage tables")
    rec.add_argument("--publish", required=True, help="root folder of the published deliverables")
    rec.add_argument("--run-tag", help="identifier of the run; the same tag resumes a stopped run")
    rec.add_argument("--expect-total", type=float, help="expected total revenue in euros")
    rec.add_argument("--expect-counts", help='JSON object of expected row counts, e.g. {"raw_erp": 825}')
    job = sub.add_parser("job", help="run one job of cellarbook.plans.runs")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "reconcile":
        from cellarbook.operators.quality import CheckFailed
        from cellarbook.plans.reconcile import Expectations, reconcile_catalog
        from cellarbook.sources.extracts import read_extracts

        exp = Expectations(
            row_counts=json.loads(args.expect_counts) if args.expect_counts else None,
            total_revenue=args.expect_total,
        )
        try:
            rows = reconcile_catalog(
                spark, read_extracts(spark, args.data), args.tables, args.publish, exp, run_tag=args.run_tag
            ).collect()
        except CheckFailed as failed:
            for r in failed.rows:
                print(json.dumps(r.asDict()))
            print(str(failed), file=sys.stderr)
            return 2
        for r in rows:
            print(json.dumps(r.asDict()))
        return 0

    from cellarbook.plans import runs

    fn = getattr(runs, args.name, None)
    if fn is None or args.name.startswith("_"):
        parser.error(f"unknown job {args.name!r}")
    df = fn(spark, args.data)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=False)
    if "passed" in df.columns and not df.where("not passed").isEmpty():
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())

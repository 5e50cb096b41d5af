"""Command line: run the batch job on one batch folder.

    spark-submit --py-files tally.zip -m tally <root> <marketplace> [report_date] [--tolerant]

``root`` holds ``reports/<marketplace>/<report_date>/{fup,marketplace}``. Without a date the
marketplace's latest batch is taken. ``--tolerant`` skips ERP records longer than their header
and ERP files without a header instead of failing.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from tally.plans.batch_files import STRICT, TOLERANT, run_batch


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tally", description="Reconcile one batch folder.")
    parser.add_argument("root")
    parser.add_argument("marketplace")
    parser.add_argument("report_date", nargs="?")
    parser.add_argument("--tolerant", action="store_true", help="skip bad ERP lines and files")
    parser.add_argument("--output-root", help="write results here instead of under root")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName("tally-batch").getOrCreate()
    run = run_batch(
        spark, args.root, args.marketplace, args.report_date,
        erp_policy=TOLERANT if args.tolerant else STRICT, output_root=args.output_root,
    )
    for row in run.buckets.orderBy("year", "month_name", "verdict").collect():  # one per bucket
        logging.info("%s: %d rows", row.output_name, row.rows)
    if args.tolerant:
        logging.info("skipped ERP records: %d, files: %d",
                     run.skipped_records.count(), run.skipped_files.count())
    logging.info("results in %s", ", ".join(run.result_folders.values()))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

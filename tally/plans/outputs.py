"""Result files: bucketed writes, per-batch replacement, the spreadsheet export and the manifest.

Each query writes into a fresh folder under the shared work folder and returns what it finds on
disk, so a reader sees exactly what a downstream user of the files would.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.reconciliation import all_reconciled, reconciled
from tally.sinks import buckets, report_csv
from tally.workspace import run_dir


def _staged(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Materialise ``rows`` once as parquet in the shared folder (cuts lineage; survives the
    loss of executors, unlike a cache), in one folder per batch."""
    path = run_dir(spark, name)
    rows.write.partitionBy("report_date").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2W results written per batch and opening month; rows per written output."""
    rows = reconciled(spark, data_dir, "b2w")
    path = run_dir(spark, "write_by_month")
    keys = buckets.write_by_month(rows, path)
    schema = buckets.schema_with(rows, buckets.BUCKET_TYPES[:3])
    return buckets.bucket_counts(spark, path, schema, keys)


def write_by_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2W results written per batch, opening month and verdict; rows per written bucket."""
    rows = reconciled(spark, data_dir, "b2w")
    path = run_dir(spark, "write_by_verdict")
    keys = buckets.write_by_verdict(rows, path)
    schema = buckets.schema_with(rows, buckets.BUCKET_TYPES)
    return buckets.bucket_counts(spark, path, schema, keys)


def replace_batch_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every batch's result folder twice, first with no settlements, then in full; the
    second run must leave nothing of the first. Returns the buckets found afterwards."""
    from tally.operators.erp import erp_orders
    from tally.operators.ledgers import pivot_b2w
    from tally.operators.reconcile import reconcile_b2w
    from tally.sources.tables import read_erp, read_lines

    erp = erp_orders(read_erp(spark, data_dir))
    pivot = pivot_b2w(read_lines(spark, data_dir, "b2w_ledger"))
    no_settlements = pivot.where(F.lit(False))  # the first run sees an empty settlement side
    first = _staged(spark, reconcile_b2w(erp, no_settlements), "replace_batch_output_first")
    second = _staged(spark, reconciled(spark, data_dir, "b2w"), "replace_batch_output_second")
    batches = sorted(
        r.report_date for r in first.select("report_date").union(second.select("report_date"))
        .distinct().collect()
    )  # batch names only: two per month at most
    root = run_dir(spark, "replace_batch_output")
    for run in (first, second):
        # Each batch folder is its own write; they run concurrently as separate Spark jobs.
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(
                lambda batch: buckets.replace_batch_results(
                    run.where(F.col("report_date") == batch), f"{root}/{batch}/resultado"
                ),
                batches,
            ))
    schema = buckets.schema_with(second.drop("report_date"), buckets.BUCKET_TYPES[1:])
    found = [
        spark.read.schema(schema).parquet(f"{root}/{batch}/resultado")
        .groupBy("year", "month_name", "verdict").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(batch).alias("report_date"), "year", "month_name", "verdict", "rows")
        for batch in batches
    ]
    return reduce(DataFrame.unionByName, found)


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2W results as semicolon CSV with BR number and date text, read back as text."""
    rows = reconciled(spark, data_dir, "b2w")
    path = run_dir(spark, "export_report")
    report_csv.write_report(rows, path)
    return report_csv.read_report(spark, path, rows.columns)


def report_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty result bucket of the five reconciliations, named as the batch job names
    its files, with row counts."""
    rows = buckets.with_buckets(all_reconciled(spark, data_dir))
    counted = rows.groupBy("marketplace", "report_date", "year", "month_name", "verdict").agg(
        F.count(F.lit(1)).alias("rows")
    )
    name = F.concat_ws(
        "-", "report_date", "marketplace", "month_name", F.lit("consolidado"), "verdict"
    )
    return counted.select(
        "marketplace", "report_date", "year", "month_name", "verdict", name.alias("output_name"), "rows"
    )

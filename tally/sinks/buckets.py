"""Reconciled rows written as buckets: one folder per batch, opening month and verdict.

A bucket is a Hive-style partition ``year=/month_name=/verdict=`` under a batch's result folder.
Spark writes only partitions that have rows, so empty buckets never appear. Rows without an ERP
opening date (settlement-only rows) go to year 0, month ``ERRO``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions import month_name, year_or_zero

EQUAL = "IGUAL"
DIFFERENT = "DIFERENTE"


def with_buckets(rows: DataFrame, *, verdict: bool = True) -> DataFrame:
    """Add ``year``, ``month_name`` and (optionally) ``verdict`` bucket columns."""
    day = F.col("dt_abertura")
    cols = {"year": year_or_zero(day), "month_name": month_name(day)}
    if verdict:
        cols["verdict"] = F.when(F.col("total_igual"), F.lit(EQUAL)).otherwise(F.lit(DIFFERENT))
    return rows.withColumns(cols)


def schema_with(rows: DataFrame, extra: list[tuple[str, T.DataType]]) -> T.StructType:
    names = {f.name for f in rows.schema.fields}
    fields = list(rows.schema.fields) + [T.StructField(n, t) for n, t in extra if n not in names]
    return T.StructType(fields)


BUCKET_TYPES = [
    ("report_date", T.StringType()), ("year", T.IntegerType()),
    ("month_name", T.StringType()), ("verdict", T.StringType()),
]


def write_buckets(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """One folder per bucket. Small buckets get one file; adaptive execution splits large ones."""
    rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(path)


def read_buckets(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read written buckets back with explicit types (partition values are not type-guessed)."""
    return spark.read.schema(schema).parquet(path)


def bucket_counts(spark: SparkSession, path: str, rows_schema: T.StructType, keys: list[str]) -> DataFrame:
    """Rows per written bucket, counted from the files on disk."""
    written = read_buckets(spark, path, rows_schema)
    return written.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def write_by_month(rows: DataFrame, path: str) -> list[str]:
    """One output per batch, year and opening month; returns the partition columns."""
    keys = ["report_date", "year", "month_name"]
    write_buckets(with_buckets(rows, verdict=False), path, keys)
    return keys


def write_by_verdict(rows: DataFrame, path: str) -> list[str]:
    """One output per batch, year, opening month and verdict; returns the partition columns."""
    keys = ["report_date", "year", "month_name", "verdict"]
    write_buckets(with_buckets(rows), path, keys)
    return keys


def swap_in(spark: SparkSession, new: str, folder: str) -> None:
    """Make the finished folder ``new`` the content of ``folder``.

    What ``folder`` held before, whoever wrote it, moves to a folder of its own in ``anteriores``
    beside it. A run that stops between the two moves leaves no ``folder``, and the next run fills it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = path(folder)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        earlier = path(target.getParent(), f"anteriores/{uuid.uuid4().hex}")
        fs.mkdirs(earlier.getParent())
        _move(fs, target, earlier)
    _move(fs, path(new), target)


def _move(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def replace_batch_results(rows: DataFrame, result_folder: str) -> str:
    """Write one batch's buckets and make them the only content of its result folder.

    They are written beside the folder and swapped in once complete, so a failed run changes nothing.
    """
    spark, new = rows.sparkSession, f"{result_folder.rstrip('/')}-{uuid.uuid4().hex}"
    keys = ["year", "month_name", "verdict"]
    try:
        write_buckets(with_buckets(rows).drop("report_date"), new, keys)
    except Exception:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
        raise
    swap_in(spark, new, result_folder)
    return result_folder

"""Global rank without funnelling every row through one task.

``rank()`` over an unpartitioned window moves the whole table into a single partition. Here the
rows are range-partitioned on the sort columns (equal sort keys always land in one partition),
ranked within each partition, and shifted by the number of rows in the partitions before it; the
per-partition counts are one row per partition, a table whose size is set by the partition
count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.workspace import run_dir

_PART = "_tally_part"
_LOCAL = "_tally_local_rank"


def global_rank(df: DataFrame, order: list[Column], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based rank of each row in ``order``; ties share the lower rank."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range borders come from a sample, so a second run of the shuffle could draw others. Ranks and
    # counts therefore read one written copy.
    path = run_dir(spark, "global-rank")
    df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    local = ranged.withColumn(_LOCAL, F.rank().over(Window.partitionBy(_PART).orderBy(*order)))
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col(_LOCAL)).cast("long"))
        .drop(_PART, _LOCAL, "_offset")
    )

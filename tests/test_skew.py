"""Outer joins where one order key holds a third of the rows: Spark splits that key between tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally.operators.joins import outer_join

# Thresholds low enough for a small table to count as skewed.
SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture()
def small_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL}
    for k, v in SMALL.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("partner", ["hot", "none"])
def test_a_key_with_a_third_of_the_rows_is_split(spark, small_thresholds, partner):
    n = 90_000
    key = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
    left = spark.range(0, n, 1, 8).select(key.alias("lk"), F.col("id").alias("lv"))
    right = spark.createDataFrame([(partner, 1), ("1", 2), ("x", 3)], "rk string, rv int")
    joined = outer_join(left, right, [("lk", "rk")], "full_outer")
    rows = joined.collect()
    assert len(rows) == n + (1 if partner == "hot" else 2)
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()

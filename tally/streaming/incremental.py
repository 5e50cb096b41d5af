"""Keep per-batch results current as lines arrive, exactly once across stops and restarts.

Each micro-batch is handled by :class:`RecomputeTouched` inside ``foreachBatch``:

1. the micro-batch's lines, or what a job condenses them to, are stored in a table partitioned by the
   partition columns and the micro-batch id. A replayed micro-batch (after a failure between the
   write and the commit of the streaming checkpoint) overwrites its own partitions, so lines are
   never stored twice;
2. the result partitions of the report batches the micro-batch touched are recomputed from the
   stored lines of those batches only and replace the old ones in place.

Late files have no cut-off: a line of an old batch simply touches that batch again. The cost of
a trigger is proportional to the batches it touches, not to the history. A trigger should therefore take
all lines at hand: if a limit cuts a large delivery into many triggers, each computes its batches again.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MICRO_BATCH = "_micro_batch"


class RecomputeTouched:
    """``foreachBatch`` handler; see the module docstring."""

    def __init__(self, lines_path: str, result_path: str, keys: list[str],
                 compute: Callable[[DataFrame], DataFrame],
                 condense: Callable[[DataFrame], DataFrame] = lambda lines: lines):
        self.lines_path = lines_path.rstrip("/")
        self.result_path = result_path.rstrip("/")
        self.keys = keys
        self.compute = compute
        self.condense = condense

    def __call__(self, micro: DataFrame, batch_id: int) -> None:
        spark, micro = micro.sparkSession, self.condense(micro)
        schema = micro.schema
        micro.withColumn(MICRO_BATCH, F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*self.keys, MICRO_BATCH).parquet(self.lines_path)
        lines = spark.read.schema(schema).parquet(self.lines_path)
        # The touched partitions: a handful of batch names per trigger, told by the folders just written.
        touched = [tuple(r) for r in lines.where(F.col(MICRO_BATCH) == batch_id).select(*self.keys).distinct().collect()]
        if not touched:
            return
        # A predicate on partition columns only: the scan lists and reads just those partitions.
        cond = F.lit(False)
        for values in touched:
            match = F.lit(True)
            for k, v in zip(self.keys, values):
                match = match & (F.col(k) == F.lit(v))
            cond = cond | match
        result = self.compute(lines.where(cond))
        result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            *self.keys
        ).parquet(self.result_path)


def start(stream: DataFrame, handler: RecomputeTouched, checkpoint: str, *,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run ``stream`` through ``handler`` with a durable checkpoint."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

"""Deal records into shards of nearly equal size through a fixed set of virtual slots.

A record's id alone decides its slot, one of thousands. Which shard a slot belongs to is written
in a small table, kept in versions. To rebalance, a few slots of that table change their shard and
the edited table is saved as the next version: only the records of those slots move.

Nothing but sizes per slot reaches the driver, so its memory depends on the number of slots, not
on the number of records.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.texts import documents, id_and_text
from tally.workspace import run_dir

SLOTS = 8192


def sized_records(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, size (UTF-8 bytes and one more), text_crc32 and virtual_slot of each record."""
    text = F.coalesce("text", F.lit(""))
    return id_and_text(docs, id_col, text_col).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_loads(records: DataFrame, slots: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows of every slot."""
    size, rows = np.zeros(slots, dtype=np.int64), np.zeros(slots, dtype=np.int64)
    for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        size[r.virtual_slot], rows[r.virtual_slot] = r.size, r.n
    return size, rows


def even_map(slots: int, shards: int) -> np.ndarray:
    """The first map: slots dealt out in turn."""
    return np.arange(slots) % shards


def rebalanced(shard_of: np.ndarray, size: np.ndarray, shards: int) -> np.ndarray:
    """An edited copy of the map with nearly equal bytes in all shards.

    Again and again, the fullest shard gives a slot to the emptiest one, or swaps one for a smaller
    slot, whichever comes closest to halving their difference, until no exchange lowers it.
    """
    shard_of = shard_of.copy()
    total = np.bincount(shard_of, weights=size, minlength=shards).astype(np.int64)
    while True:
        full, empty = int(total.argmax()), int(total.argmin())
        gap = total[full] - total[empty]
        give = np.flatnonzero((shard_of == full) & (size > 0))
        take = np.flatnonzero((shard_of == empty) & (size > 0))
        give = give[np.argsort(size[give], kind="stable")]
        back = np.append(size[take], 0)
        if not len(give):
            return shard_of
        # For each slot that could come back, the given slot closest to it plus half the gap.
        at = np.searchsorted(size[give], back + gap // 2)
        near = np.stack([np.maximum(at - 1, 0), np.minimum(at, len(give) - 1)])
        moved = size[give][near] - back
        left = np.abs(gap - 2 * moved)
        side, best = np.unravel_index(left.argmin(), left.shape)
        if left[side, best] >= gap:
            return shard_of
        shard_of[give[near[side, best]]] = empty
        if best < len(take):
            shard_of[take[best]] = full
        total[full] -= moved[side, best]
        total[empty] += moved[side, best]


def save_map(spark: SparkSession, folder: str, version: int, shard_of: np.ndarray) -> None:
    """Write one version of the map; a version is never overwritten."""
    rows = [(slot, int(shard)) for slot, shard in enumerate(shard_of)]
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> np.ndarray:
    rows = spark.read.parquet(f"{folder}/version={version}").orderBy("virtual_slot").collect()
    return np.array([r.shard for r in rows], dtype=np.int64)


def placed(records: DataFrame, shard_of: np.ndarray, rows: np.ndarray) -> DataFrame:
    """Each record with its shard and its place there, counted from 0 without gaps.

    A shard holds its slots one after another, so a record's place is its rank within its slot
    behind the rows of the slots before. No task sorts more than one slot.
    """
    order = np.lexsort((np.arange(len(shard_of)), shard_of))
    before = np.cumsum(rows[order]) - rows[order]
    first_of_shard = np.searchsorted(shard_of[order], shard_of[order])
    starts = before - before[first_of_shard]
    table = [(int(s), int(shard_of[s]), int(b)) for s, b in zip(order, starts, strict=True)]
    slots = records.sparkSession.createDataFrame(table, "virtual_slot int, shard int, start long")
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return records.withColumn("rank", rank).join(F.broadcast(slots), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"), "virtual_slot"
    )


def byte_shards(
    docs: DataFrame, folder: str, shards: int = 8, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per record with its shard, so that all shards hold nearly the same bytes.

    Columns: doc_id, size, text_crc32, law, shard, slot (the record's place in its shard),
    grown_shard (null: adding a shard edits the map instead), virtual_slot. Null texts count as
    empty; repeated rows share a virtual slot and get places of their own; an empty table gives an
    empty result. ``folder`` receives the sized records and versions 1 (slots dealt in turn) and
    2 (rebalanced) of the map.
    """
    spark = docs.sparkSession
    sized_records(docs, slots, id_col, text_col).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    size, rows = slot_loads(records, slots)
    save_map(spark, f"{folder}/map", 1, even_map(slots, shards))
    save_map(spark, f"{folder}/map", 2, rebalanced(even_map(slots, shards), size, shards))
    return placed(records, load_map(spark, f"{folder}/map", 2), rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def byte_shards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return byte_shards(documents(spark, data_dir), run_dir(spark, "shards"))

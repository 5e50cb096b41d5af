"""Find texts that are equal apart from white space, and keep one row of each.

Rows combine in three steps, so that even a text that fills a third of the corpus never meets in
one task: equal texts of a task combine before anything is shuffled; the tasks' results are dealt
by digest and a salt, and combine there; the few salt winners of a digest combine globally. The
first two steps group by the text itself beside its digest, and the last one compares the texts
that share a digest, so a hash collision stops the job instead of merging two texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.texts import ROW_KEY, documents, id_and_text

#: Characters that do not count when texts are compared.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SALTS = 32
_LONGEST = 2**31 - 1


def _measured(text: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Length of each text, the digest of the text without white space, and that content."""
    text = text.fill_null("")
    content = [x.translate(None, WHITE_SPACE) for x in text.cast(pa.binary()).to_pylist()]
    digest = [hashlib.sha256(x).hexdigest() for x in content]
    return pc.utf8_length(text).cast(pa.int64()), pa.array(digest, pa.string()), pa.array(content, pa.binary())


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *_measured(batch.column("text"))],
            names=["doc_id", "n_chars", "text_sha256", "content"],
        )


def with_content(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, length, and its text without white space, with the digest of that."""
    return id_and_text(docs, id_col, text_col).mapInArrow(
        _contents, "doc_id long, n_chars long, text_sha256 string, content binary"
    )


def text_groups(contents: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: text_sha256, keep_id and group_size.

    Length and id are packed into one number, smallest for the longest text and then the smallest
    id, because Spark can keep numbers, unlike structs, in its hash aggregation.
    """
    id_range, id_offset = F.lit(Decimal(10**20)), F.lit(Decimal(2**63))
    shortness = (F.lit(_LONGEST) - F.col("n_chars")).cast("decimal(10,0)")
    order = shortness * id_range + F.col("doc_id").cast("decimal(20,0)") + id_offset
    salted = (
        contents.select("text_sha256", "content", order.cast("decimal(38,0)").alias("best"))
        .withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("text_sha256", "salt", "content")
        .agg(F.min("best").alias("best"), F.count("*").alias("n"))
    )
    whole = salted.groupBy("text_sha256").agg(
        F.min("best").alias("best"), F.sum("n").alias("n"),
        F.min("content").alias("low"), F.max("content").alias("high"),
    )
    clash = F.raise_error(F.concat(F.lit("two different texts have the SHA-256 "), F.col("text_sha256")))
    return whole.select(
        "text_sha256",
        (F.col("best") % id_range - id_offset).cast("long").alias("keep_id"),
        F.when(F.col("low") == F.col("high"), F.col("n")).otherwise(clash.cast("long")).alias("group_size"),
    )


def marked_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ``exact_duplicates``, and the length n_chars of each text."""
    contents = with_content(docs, id_col, text_col)
    # Joined by a hash of the digest, both sides are shuffled anew, so that Spark can split the
    # partition of a text that fills much of the corpus.
    part = F.xxhash64("text_sha256").alias("part")
    groups = text_groups(contents).select("*", part)
    found = contents.select("doc_id", "n_chars", "text_sha256", part).join(groups, ["part", "text_sha256"])
    best = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    repeat = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy(F.desc("n_chars")))
    return found.select(
        "doc_id", "keep_id", "group_size", (best & (repeat == 1)).alias("kept"), "text_sha256", "n_chars"
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are so without white space; null counts as empty. Of equal texts the
    one with the most characters stays, then the one with the smallest id. If whole rows repeat,
    one of them stays. A row without an id stays only if its whole group has none. Other columns
    are ignored, whatever their names, and an empty table gives an empty result.
    """
    return marked_rows(docs, id_col, text_col).drop("n_chars")


def _lengths_and_digests(text: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(_measured(text)[:2], names=["n_chars", "text_sha256"])


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows are told apart by id, length and digest together, as ids may be null or repeat.
    """
    # A null id is left out of the key, which then has two parts instead of three.
    key = lambda doc_id, of: F.concat_ws(" ", doc_id.cast("long"), F.col(f"{of}n_chars"), F.col(f"{of}text_sha256"))
    kept = marked_rows(docs, id_col, text_col).where("kept").select(key(F.col("doc_id"), "").alias(ROW_KEY))
    measured = F.arrow_udf(_lengths_and_digests, "struct<n_chars: long, text_sha256: string>")
    keyed = docs.withColumn(ROW_KEY, measured(F.col(f"`{text_col}`")))
    keyed = keyed.withColumn(ROW_KEY, key(F.col(f"`{id_col}`"), f"{ROW_KEY}."))
    return keyed.join(kept, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]).drop(ROW_KEY)


def exact_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_duplicates(documents(spark, data_dir))

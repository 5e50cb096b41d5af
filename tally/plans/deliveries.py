"""Find the lines that changed when batches are delivered again.

A delivery is summed up in a tree of digests: of its batches, of the files of a batch, and of the
blocks of a file. Two deliveries are compared from the top, and only below digests that differ. The
lines themselves are compared in the blocks that are left.

The tree has one row per ``BLOCK`` lines. Store it beside a delivery, by batch, and the next comparison
reads the old lines only where something changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.sources.tables import LINEAGE

#: Line numbers that fall into one block.
BLOCK = 1000

LEVELS = ["report_date", "source_file", "block"]


def _with_block(lines: DataFrame) -> DataFrame:
    return lines.withColumn("block", F.floor(F.col("line_no") / BLOCK))


def _line_digest(fields: list[str]) -> Column:
    """A hash of all fields. Spark's hash skips nulls, so each field also says whether it is null."""
    parts = [part for field in fields for part in (F.col(field), F.col(field).isNull())]
    return F.xxhash64("line_no", *parts).cast("decimal(38,0)")


def digest_tree(lines: DataFrame, fields: list[str]) -> DataFrame:
    """One row per block: report_date, source_file, block, lines and digest.

    Digests are sums, so the order of lines does not matter, a line that occurs twice differs from one
    that occurs once, and the digests of files and batches are sums of those below.
    """
    return _with_block(lines).groupBy(*LEVELS).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(_line_digest(fields)).alias("digest")
    )


def changed_blocks(before: DataFrame, after: DataFrame) -> DataFrame:
    """The blocks whose digests differ between two trees, found level by level."""
    differing = None
    for depth in range(1, len(LEVELS) + 1):
        keys, sides = LEVELS[:depth], []
        for tree, sign in ((before, 1), (after, -1)):
            tree = tree if differing is None else tree.join(differing, LEVELS[: depth - 1], "left_semi")
            sides.append(tree.select(*keys, (F.col("lines") * sign).alias("lines"), (F.col("digest") * sign).alias("digest")))
        differing = sides[0].union(sides[1]).groupBy(*keys).agg(
            F.sum("lines").alias("lines"), F.sum("digest").alias("digest")
        ).where("lines <> 0 or digest <> 0").select(*keys)
    return differing


def changed_lines(before: DataFrame, after: DataFrame, fields: list[str], tree: DataFrame | None = None) -> DataFrame:
    """Every line of two deliveries that does not occur equally often in both.

    Returns report_date, source_file, line_no, ``fields``, times_before and times_after. A line whose
    text changed gives two rows, its old text and its new one; added and removed lines give one.
    Nulls equal each other. ``tree`` is the stored digest tree of ``before``, if there is one. Lines
    must have a batch, a file and a line number; other columns are ignored.
    """
    columns = [*LINEAGE, *fields]
    tree = digest_tree(before, fields) if tree is None else tree
    blocks = changed_blocks(tree, digest_tree(after, fields))
    sides = [
        _with_block(lines).join(blocks, LEVELS, "left_semi").select(*columns, F.lit(old).alias("times_before"), F.lit(1 - old).alias("times_after"))
        for lines, old in ((before, 1), (after, 0))
    ]
    return sides[0].union(sides[1]).groupBy(*columns).agg(
        F.sum("times_before").alias("times_before"), F.sum("times_after").alias("times_after")
    ).where("times_before <> times_after")

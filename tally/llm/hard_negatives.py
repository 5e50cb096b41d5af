"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Vectors become whole numbers, so scores are exact inner products. Every row keeps its angles to some
reference directions. By the triangle inequality, the angle between an anchor and a row lies between
the difference and the sum of their angles to any reference. Rows are read in windows of similar
angles: for each window and anchor, the narrowest of these intervals gives bounds of the cosine, and
times the norms, widened for rounding, bounds of the scores. A window is only scored against anchors
for which these bounds meet the scores still wanted.

Anchors travel to the rows in blocks of bounded size. Each task keeps its best rows of each anchor,
and these are ranked over all tasks, so no group of rows is ever collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.texts import bounded_sample
from tally.workspace import stored

#: Rows whose id is divisible by this are anchors.
ANCHOR_EVERY = 100
POSITIVES, NEGATIVES = 5, 5
#: A negative scores at least this share of the positive, in percent.
LEAST_PERCENT = 80
SCALE = 256
#: Directions to which angles are stored: those of the middles of the whole-number cells of some rows.
REFERENCES = 16
#: Anchors that one pass over the rows serves, and those scored at once.
BLOCK, PART = 16_384, 1024
WINDOW_ROWS = 1024


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """vec_id, label and the components as whole numbers, of all rows that take part."""
    vector = F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double"))
    named = rows.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{label_col}`").cast("long").alias("label"), vector.alias("x"))
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = named.where("vec_id is not null and label is not null and x is not null").where(finite)
    return usable.select("vec_id", "label", F.transform("x", lambda x: F.floor(x * SCALE)).alias("x")).distinct()


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    count = column.value_lengths().to_numpy()
    found = np.zeros((len(column), size))
    found[np.arange(size) < count[:, None]] = column.flatten().to_numpy()
    return found


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each vector to each direction of length one; a zero vector has right angles."""
    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ directions.T / np.where(norm > 0, norm, 1), -1, 1))


def with_angles(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    """``rows`` with their angles, in an order in which neighbours have similar ones."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_matrix(batch.column("x"), directions.shape[1]), directions)
            flat = pa.FixedSizeListArray.from_arrays(pa.array(angles.ravel()), len(directions)).cast(pa.list_(pa.float64()))
            nearest = pa.array(angles.argmin(axis=1).astype(np.int32)), pa.array(angles.min(axis=1))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "x")), flat, *nearest],
                names=["vec_id", "label", "x", "angles", "nearest", "angle"],
            )

    schema = "vec_id long, label long, x array<long>, angles array<double>, nearest int, angle double"
    return rows.mapInArrow(measure, schema).sortWithinPartitions("nearest", "angle").drop("nearest", "angle")


@dataclass
class Wanted:
    """Scores from ``low`` to ``high`` that each anchor still looks for, on one side of its label."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    slot: np.ndarray  # tells several wishes of an anchor apart
    low: np.ndarray
    high: np.ndarray
    same_label: bool


def may_meet(wanted: Wanted, norm: np.ndarray, angles: np.ndarray) -> np.ndarray:
    """Which wishes some row of a window may meet, by its rows' norms and angles."""
    low, high = angles.min(axis=0), angles.max(axis=0)
    least = np.maximum(np.maximum(low - wanted.angles, wanted.angles - high), 0).max(axis=1)
    most = np.minimum(wanted.angles + high, 2 * np.pi - wanted.angles - low).min(axis=1)
    top, bottom = np.cos(least), np.cos(np.minimum(most, np.pi))
    own, small, large = np.linalg.norm(wanted.vectors, axis=1), norm.min(), norm.max()
    slack = 1 + 1e-6 * own * large
    upper = own * np.where(top > 0, large, small) * top + slack
    lower = own * np.where(bottom > 0, small, large) * bottom - slack
    return (upper >= wanted.low) & (lower <= wanted.high)


def best_rows(rows: DataFrame, wanted: Wanted, count: int, dimensions: int) -> DataFrame:
    """The ``count`` best rows for every wish: anchor_id, slot, vec_id, score and rank."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = wanted.low.copy()
        found = [np.zeros(0, np.int64)] * 3  # wish, score, row id

        def best(wish: np.ndarray, score: np.ndarray, row: np.ndarray) -> list[np.ndarray]:
            order = np.lexsort((row, -score, wish))
            wish = wish[order]
            kept = np.arange(len(wish)) - np.searchsorted(wish, wish) < count
            return [wish[kept], score[order][kept], row[order][kept]]

        for batch in batches:
            every, angle = _matrix(batch.column("x"), dimensions), _matrix(batch.column("angles"), wanted.angles.shape[1])
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            norms = np.linalg.norm(every, axis=1)
            for at in range(0, len(ids), WINDOW_ROWS):
                now = slice(at, at + WINDOW_ROWS)
                still = Wanted(**{**vars(wanted), "low": low})
                meet = np.flatnonzero(may_meet(still, norms[now], angle[now]))
                new = [found]
                for part in np.split(meet, range(PART, len(meet), PART)):
                    score = wanted.vectors[part] @ every[now].T
                    fits = (wanted.labels[part, None] == labels[now]) == wanted.same_label
                    fits &= (wanted.ids[part, None] != ids[now]) & (score >= low[part, None]) & (score <= wanted.high[part, None])
                    if fits.shape[1] > count:
                        # Of a window, only rows that tie with its count-th best can be among the best.
                        held = np.where(fits, score, -np.inf)
                        fits &= score >= np.partition(held, -count, axis=1)[:, -count, None]
                    wish, row = np.nonzero(fits)
                    new.append([part[wish], score[wish, row].astype(np.int64), ids[now][row]])
                found = best(*map(np.concatenate, zip(*new, strict=True)))
                full = np.flatnonzero(np.bincount(found[0], minlength=len(low)) == count)
                last = np.searchsorted(found[0], full, side="right") - 1
                low[full] = np.maximum(low[full], found[1][last])
        wish, score, row = found
        yield pa.RecordBatch.from_arrays(
            [pa.array(wanted.ids[wish]), pa.array(wanted.slot[wish]), pa.array(row), pa.array(score)],
            names=["anchor_id", "slot", "vec_id", "score"],
        )

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInArrow(search, "anchor_id long, slot long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _anchor_blocks(anchors: DataFrame, dimensions: int, references: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, labels, vectors and angles of all anchors, one block at a time."""
    blocks = -(-anchors.count() // BLOCK)
    for block in range(blocks):
        held = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        yield (
            held.column("vec_id").to_numpy(), held.column("label").to_numpy(),
            _matrix(held.column("x"), dimensions), _matrix(held.column("angles"), references),
        )


def hard_negatives(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    anchor_every: int = ANCHOR_EVERY,
) -> DataFrame:
    """For each anchor and positive, the best negatives: anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Anchors are the rows whose id is divisible by ``anchor_every``. An anchor's positives are the five
    best other rows of its label. The negatives of a positive are the five best rows of other labels
    that score at most as high as it and at least 80 % of that; equal scores go by the smaller id.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no
    part. Equal rows count once, and of two vectors the shorter one counts as ending in zeros. Rows
    that share an id are each other's copies and never an anchor's positives or negatives. Vectors
    whose products pass 2**53 are refused, as scores could not be exact. An empty table gives no rows.
    """
    spark = rows.sparkSession
    whole = stored(whole_vectors(rows, id_col, vector_col, label_col), "whole-vectors")
    size = whole.agg(F.max(F.size("x")), F.max(F.array_max(F.transform("x", F.abs)))).first()
    dimensions, largest = size[0] or 0, size[1] or 0
    if dimensions * largest**2 >= 2**53:
        raise ValueError(f"vectors with components up to {largest / SCALE} have no exact scores")
    result = spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    if not dimensions:
        return result
    chosen = _matrix(bounded_sample(whole, REFERENCES, "vec_id").toArrow().column("x"), dimensions) + 0.5
    placed = stored(with_angles(whole, chosen / np.linalg.norm(chosen, axis=1, keepdims=True)), "vector-angles")
    for ids, labels, vectors, angles in _anchor_blocks(placed.where(F.col("vec_id") % anchor_every == 0), dimensions, len(chosen)):
        bound = np.full(len(ids), 2.0**53)
        wanted = Wanted(ids, labels, vectors, angles, np.arange(len(ids)), -bound, bound, same_label=True)
        positives = best_rows(placed, wanted, POSITIVES, dimensions).toArrow()  # five of each anchor of the block
        if not len(positives):
            continue
        score, anchor = positives.column("score").to_numpy(), positives.column("slot").to_numpy()
        low = -((-LEAST_PERCENT * score) // 100)
        wanted = Wanted(
            ids[anchor], labels[anchor], vectors[anchor], angles[anchor], np.arange(len(anchor)), low.astype(float),
            score.astype(float), same_label=False,
        )
        about = spark.createDataFrame(pa.table({
            "slot": np.arange(len(anchor)), "positive_id": positives.column("vec_id").to_numpy(), "positive_score": score,
        }))
        found = best_rows(placed, wanted, NEGATIVES, dimensions).join(about, "slot").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        result = result.union(found)
    return result

"""Grade texts with an ordinal regression and select the good ones.

Ratings come in ordered grades: 0 for toxic text, 1 for junk, 2 for good text. The model is a cumulative-link regression: one weight per hashed text feature, shared by all
grades, adds up to a score, and ordered thresholds cut the score into grades. It gives every text
an expected grade and the probability of reaching the top grade, by which texts are selected.

The model is fitted on a sample of rated texts whose size is bounded by ``SAMPLE``; scoring needs
no shuffle.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import WORD_BYTES, bounded_sample, documents, id_and_text, word_slices

#: Most rated texts the model is fitted on.
SAMPLE = 8000
#: Texts of the sample that must hold a feature for it to count, and how far (as chi-squared) their
#: grades must differ from those of all texts. Without this, thousands of rare words add up to noise.
LEAST_TEXTS, LEAST_DIFFERENCE = 6, 40
#: With fewer ratings than ``MANY`` both bounds shrink in proportion, down to these.
FEWEST_TEXTS, SMALLEST_DIFFERENCE, MANY = 3, 9, 1000
#: Ratings of each grade below which a fit is reported as unreliable.
LEAST_RATINGS = 20
FEATURE_BITS = 20
#: Bytes of the word beginnings that count as features beside whole words.
STEM = 5
OFTEN = 3
GRADES = 3

MARKS = ~WORD_BYTES
MARKS[list(b" \t\r\n")] = False


def features(column: pa.Array):
    """For each slice: its first text, the number of texts, and their distinct features.

    Features are words, word beginnings, beginnings that occur ``OFTEN`` times, and runs of
    punctuation, hashed together. Features 1 to 10 say how many tenths of the words repeat the word
    before them.
    """
    shift = np.uint64(64 - FEATURE_BITS)
    for words, marks in zip(word_slices(column), word_slices(column, MARKS), strict=True):
        stems = (words.row << FEATURE_BITS) | ((words.hashes(STEM) * np.uint64(3)) >> shift).astype(np.int64)
        stems, count = np.unique(stems, return_counts=True)
        hashes = words.hashes()
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1]))
        tenths = 10 * np.bincount(words.row[again], minlength=words.texts) // np.maximum(np.diff(words.bounds), 1)
        stuck = np.flatnonzero(tenths)
        row = np.concatenate([words.row, marks.row])
        value = np.concatenate([hashes, marks.hashes()]) >> shift
        pair = (row << FEATURE_BITS) | value.astype(np.int64)
        # Flipping the lowest bits turns a beginning's feature into the one for its frequent use.
        pair = np.unique(np.concatenate([pair, stems, stems[count >= OFTEN] ^ 0x5555, (stuck << FEATURE_BITS) | tenths[stuck]]))
        yield words.first, words.texts, pair >> FEATURE_BITS, pair & ((1 << FEATURE_BITS) - 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    weights: np.ndarray  # by feature
    thresholds: np.ndarray  # ascending, one between each two grades

    def tails(self, column: pa.Array) -> np.ndarray:
        """For each text, the probability of reaching each grade above 0."""
        score = np.zeros(len(column))
        for first, texts, row, feature in features(column):
            score[first : first + texts] = np.bincount(row, self.weights[feature], minlength=texts)
        return sigmoid(score[:, None] - self.thresholds)


def fitted(texts: pa.Array, grades: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 1e-5) -> OrdinalModel:
    """Fit weights and thresholds by gradient steps on the likelihood of all grades.

    Weights stay at or below zero: a text is good unless something in it speaks against it, so
    that short texts are not rejected for what they lack. Without ratings every text gets the top grade.
    Warns if a grade has fewer than ``LEAST_RATINGS`` ratings, with which many bad texts pass.
    """
    rated = np.bincount(grades, minlength=GRADES)
    if rated.min() < LEAST_RATINGS:
        warnings.warn(f"too few ratings to tell bad texts reliably: {rated.tolist()} of grades 0 to {GRADES - 1}", stacklevel=2)
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    if not len(grades):
        return OrdinalModel(weights, np.arange(-GRADES, -1, dtype=float))
    rows, held = [], []
    for first, _, row, feature in features(texts):
        rows.append(first + row)
        held.append(feature)
    row, feature = np.concatenate(rows), np.concatenate(held)
    seen = np.stack([np.bincount(feature[grades[row] == g], minlength=len(weights)) for g in range(GRADES)])
    expected = seen.sum(axis=0) * (rated / len(grades))[:, None]
    difference = ((seen - expected) ** 2 / np.maximum(expected, 1e-9)).sum(axis=0)
    part = len(grades) / MANY
    least_texts = np.clip(LEAST_TEXTS * part, FEWEST_TEXTS, LEAST_TEXTS)
    least_difference = np.clip(LEAST_DIFFERENCE * part, SMALLEST_DIFFERENCE, LEAST_DIFFERENCE)
    telling = (seen.sum(axis=0) >= least_texts) & (difference >= least_difference)
    row, feature = row[telling[feature]], feature[telling[feature]]
    known, column = np.unique(feature, return_inverse=True)

    share = np.full(len(grades), 1 / len(grades))
    # The thresholds are the first one and the logarithms of the gaps above it.
    value = np.concatenate([np.zeros(len(known)), [-1.0], np.zeros(GRADES - 2)])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        gaps = np.exp(value[len(known) + 1 :])
        cuts = value[len(known)] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, value[column], minlength=len(grades))
        reach = np.hstack([np.ones((len(grades), 1)), sigmoid(score[:, None] - cuts), np.zeros((len(grades), 1))])
        slope = reach * (1 - reach)
        each = np.arange(len(grades))
        likely = np.maximum(reach[each, grades] - reach[each, grades + 1], 1e-9)
        low, high = share * slope[each, grades] / likely, share * slope[each, grades + 1] / likely
        by_cut = np.bincount(grades, low, GRADES + 1)[1:-1] - np.bincount(grades + 1, high, GRADES + 1)[1:-1]
        above = np.cumsum(by_cut[::-1])[::-1]
        change = np.concatenate([
            np.bincount(column, (high - low)[row], len(known)) + decay * value[: len(known)],
            above[:1], above[1:] * gaps,
        ])
        mean = 0.9 * mean + 0.1 * change
        square = 0.99 * square + 0.01 * change**2
        value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        np.minimum(value[: len(known)], 0, out=value[: len(known)])
    weights[known] = value[: len(known)]
    gaps = np.exp(value[len(known) + 1 :])
    return OrdinalModel(weights, value[len(known)] + np.concatenate([[0.0], np.cumsum(gaps)]))


def rated_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> tuple[pa.Array, np.ndarray]:
    """Texts and grades of at most ``most`` rated documents, chosen by a hash of their ids."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    rated = labels.where("quality is not null and toxic is not null").select("doc_id", grade.alias("grade"))
    chosen = bounded_sample(rated.dropDuplicates(["doc_id"]), most)
    rows = docs.join(F.broadcast(chosen), "doc_id").select("text", "grade").toArrow()
    return rows.column("text").combine_chunks(), rows.column("grade").to_numpy().astype(np.int64)


def graded(docs: DataFrame, model: OrdinalModel, text_col: str = "text", into: str = "grading") -> DataFrame:
    """``docs`` with a column ``into``: expected_grade and p_good."""

    @F.arrow_udf("struct<expected_grade: double, p_good: double>")
    def grade(text: pa.Array) -> pa.Array:
        tails = model.tails(text)
        return pa.StructArray.from_arrays(
            [pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])], names=["expected_grade", "p_good"]
        )

    return docs.withColumn(into, grade(F.col(f"`{text_col}`")))


def quality_grades(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, expected_grade (0 to 2), p_good, selected.

    ``labels`` rates some documents (doc_id, quality 0 or 1, toxic 0 or 1); rows with nulls are
    ignored. A text is selected if it reaches the top grade with a probability of one half. Null
    counts as empty, and an empty text has only the thresholds to go by. Equal texts get equal
    grades.
    """
    docs = id_and_text(docs, id_col, text_col)
    found = graded(docs, fitted(*rated_sample(docs, labels)))
    return found.select("doc_id", "grading.*", (F.col("grading.p_good") >= 0.5).alias("selected"))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The selected rows of ``docs``, with all their columns."""
    model = fitted(*rated_sample(id_and_text(docs, id_col, text_col), labels))
    return graded(docs, model, text_col, "_grading").where("_grading.p_good >= 0.5").drop("_grading")


def quality_grades_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_grades(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))

"""Find the languages of a text and their shares.

Every language has a profile: the frequencies of its three-byte sequences, learned from texts of
known language. A text is a mixture: each of its stretches of 64 bytes is in one language, drawn
from the text's language proportions. Expectation-maximisation estimates these proportions from the
stretches' likelihoods. It starts from all languages; the one with the smallest share is left out as
long as that costs less likelihood than a penalty per language, so that a text in one language is
not given a little of every other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import FOLD, documents, id_and_text, slices, text_buffer

GRAM_BITS = 16
STRETCH = 64
ITERATIONS = 12
#: What text without letters gets.
UNKNOWN = "und"

#: Letters and bytes beyond ASCII stand for themselves, everything else for a space.
LETTERS = np.where((np.arange(256) >= 128) | ((FOLD >= ord("a")) & (FOLD <= ord("z"))), FOLD, 32).astype(np.uint32)


def grams(data: np.ndarray) -> np.ndarray:
    """Number of the three-byte sequence around each byte; the first and last byte have a space beside them."""
    byte = np.full(len(data) + 2, 32, dtype=np.uint32)
    byte[1:-1] = LETTERS[data]
    joined = (byte[:-2] << np.uint32(16)) | (byte[1:-1] << np.uint32(8)) | byte[2:]
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)


def gram_counts(rows: DataFrame) -> DataFrame:
    """How often each sequence occurs in the texts of each language: lang, gram, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            offsets, data = text_buffer(batch.column("text"))
            for r, lang in enumerate(batch.column("lang").to_pylist()):
                own = total.setdefault(lang, np.zeros(1 << GRAM_BITS, dtype=np.int64))
                own += np.bincount(grams(data[offsets[r] : offsets[r + 1]]), minlength=len(own))
        for lang, own in total.items():
            held = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(held), pa.string()), pa.array(held), pa.array(own[held])], names=["lang", "gram", "n"]
            )

    counts = rows.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class Profiles:
    """Log-frequencies of all sequences in all learned languages."""

    def __init__(self, counts: pa.Table):
        self.langs = sorted(set(counts.column("lang").to_pylist()))
        place = {lang: i for i, lang in enumerate(self.langs)}
        total = np.full((1 << GRAM_BITS, len(self.langs)), 0.5)
        total[counts.column("gram").to_numpy(), [place[x] for x in counts.column("lang").to_pylist()]] += counts.column("n").to_numpy()
        # A letter lies in three sequences, so each of them counts a third.
        self.log = (np.log(total / total.sum(axis=0)) / 3).astype(np.float32)

    def shares(self, column: pa.Array) -> np.ndarray:
        """Language proportions of every text; all zero for an empty one."""
        shares = np.zeros((len(column), len(self.langs)))
        offsets, data = text_buffer(column)
        for i, j in slices(offsets, 1 << 18):
            size = np.diff(offsets[i : j + 1])
            stretches = -(-size // STRETCH)
            first = np.cumsum(stretches) - stretches
            row = np.repeat(np.arange(j - i), stretches)
            start = (offsets[i:j] - offsets[i])[row] + STRETCH * (np.arange(len(row)) - first[row])
            if len(row):
                gram = grams(data[offsets[i] : offsets[j]])
                likely = np.stack([np.add.reduceat(log[gram], start) for log in self.log.T], axis=1)
                shares[i + np.unique(row)] = mixtures(likely.astype(np.float64), first[size > 0])
        return shares


def mixtures(likely: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Language proportions of texts from the log-likelihoods of their stretches.

    ``first`` is the first stretch of each text.
    """
    size = np.diff(np.append(first, len(likely)))
    row = np.repeat(np.arange(len(first)), size)
    best = likely.max(axis=1, keepdims=True)
    each = np.exp(likely - best)

    def fit(allowed: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Proportions and log-likelihood (less that of the best languages) of ``texts``."""
        own = texts[row]
        part, count = each[own], size[texts]
        begin, at = np.cumsum(count) - count, np.repeat(np.arange(len(count)), count)
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(ITERATIONS):
            weight = part * share[at] + 1e-300
            weight /= weight.sum(axis=1, keepdims=True)
            share = np.add.reduceat(weight, begin, axis=0) / count[:, None]
            share *= allowed
        return share, np.add.reduceat(np.log((part * share[at]).sum(axis=1) + 1e-300), begin)

    allowed = np.ones((len(first), likely.shape[1]))
    texts = np.ones(len(first), dtype=bool)
    share, value = fit(allowed, texts)
    penalty = 1 + np.log(size + 1)
    for _ in range(likely.shape[1] - 1):
        fewer = allowed[texts].copy()
        least = np.where(fewer > 0, share[texts], np.inf).argmin(axis=1)
        fewer[np.arange(len(fewer)), least] = 0
        new_share, new_value = fit(fewer, texts)
        better = new_value >= value[texts] - penalty[texts]
        texts = np.flatnonzero(texts)[better]
        allowed[texts], share[texts], value[texts] = fewer[better], new_share[better], new_value[better]
        texts = np.isin(np.arange(len(first)), texts)
        if not texts.any():
            break
    return share / share.sum(axis=1, keepdims=True)


def with_languages(docs: DataFrame, profiles: Profiles, text_col: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a column ``into``: lang_pred, score (its share) and all shares above zero."""
    langs = np.array([*profiles.langs, UNKNOWN])

    @F.arrow_udf("struct<lang_pred: string, score: double, shares: array<struct<lang: string, share: double>>>")
    def find(text: pa.Array, has_letter: pa.Array) -> pa.Array:
        shares = profiles.shares(text)
        known = has_letter.to_numpy(zero_copy_only=False).astype(bool) & (len(profiles.langs) > 0)
        best = np.where(known, shares.argmax(axis=1) if shares.size else -1, -1)
        score = np.where(known, shares.max(axis=1, initial=0), 0.0)
        mixed = [
            [{"lang": langs[k], "share": own[k]} for k in np.flatnonzero(own > 0.01)] if some else []
            for own, some in zip(shares, known, strict=True)
        ]
        return pa.StructArray.from_arrays(
            [
                pa.array(langs[best], pa.string()), pa.array(np.clip(score, 0, 1)),
                pa.array(mixed, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
            ],
            names=["lang_pred", "score", "shares"],
        )

    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return docs.withColumn(into, find(text, text.rlike(r"\p{L}")))


def document_languages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, lang_pred, score, shares.

    The profiles are learned from all documents with a language, but for those held out: the ones
    whose id, as text, has a CRC-32 that leaves 2 when divided by 4. ``lang_pred`` is the language
    with the largest share, ``score`` that share. Null texts and texts without a letter are
    ``und`` with score 0. Repeated rows get equal results; if no language can be learned, all
    texts are ``und``.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    profiles = Profiles(gram_counts(known).toArrow())
    rows = id_and_text(docs, "doc_id", "text").withColumn("held_out", held_out)
    return with_languages(rows, profiles).select("doc_id", "held_out", "language.*")


def document_languages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_languages(documents(spark, data_dir))

"""Mine collocations: phrases whose words meet far more often than chance would have it.

The texts of a language are parsed into chunks that end at words chosen by their hashes, so equal
passages give equal chunks wherever they stand. Consecutive chunks overlap by the length of a phrase
less one word. The distinct chunks, each with its number of occurrences, form a dictionary. Phrases
are counted in the dictionary alone, weighted by these numbers; a phrase in an overlap belongs to the
chunk in which it starts before the overlap, and so counts once.

Phrases are counted by length. One of k words is only counted where both phrases of k - 1 words in
it are frequent. A filter of fixed size, filled from all frequent phrases, tells which may be; what
it lets through wrongly is counted exactly like the rest and then dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.texts import Words, documents, mix, word_slices
from tally.workspace import stored

#: Most words of a phrase, fewest occurrences, and phrases returned of each language.
LONGEST, LEAST, BEST = 5, 100, 2000
#: A chunk ends before one word in so many, chosen by its hash.
TRIGGER = 16
#: Bits of the filter of frequent phrases.
FILTER_BITS = 1 << 25

#: Bytes that end a piece; no phrase crosses them.
PIECE_END = np.zeros(256, dtype=bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD = ~PIECE_END
WORD[[0x20, 0x09]] = False
UNKNOWN = "und"


def _gathered(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of the ranges from ``start`` to ``end``, one range after the other."""
    size = end - start
    before = np.cumsum(size) - size
    return data[np.repeat(start - before, size) + np.arange(size.sum())]


def _strings(data: np.ndarray, size: np.ndarray) -> pa.Array:
    """Strings of the given sizes that lie back to back in ``data``."""
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(data.tobytes())).cast(pa.string())


def _chunks(part: Words) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Text number, content and number of own words of each chunk; the overlap follows these."""
    ends = np.concatenate([[0], np.cumsum(PIECE_END[part.data])])
    piece = np.ones(len(part.start), dtype=bool)
    piece[1:] = (part.row[1:] != part.row[:-1]) | (ends[part.start[1:]] != ends[part.start[:-1]])
    first = np.flatnonzero(piece | (part.hashes() % np.uint64(TRIGGER) == 0))
    until = np.append(first[1:], len(part.start))
    piece_end = np.append(np.flatnonzero(piece), len(part.start))
    limit = piece_end[np.searchsorted(piece_end, first, side="right")]
    stop = np.minimum(until + LONGEST - 1, limit)
    # Every word with a space behind it.
    words = np.repeat(first - (np.cumsum(stop - first) - (stop - first)), stop - first) + np.arange((stop - first).sum())
    size = part.end[words] - part.start[words] + 1
    data = _gathered(np.append(part.data, np.uint8(32)), part.start[words], part.end[words] + 1)
    data[np.cumsum(size) - 1] = 32
    lengths = np.concatenate([[0], np.cumsum(size)])
    bounds = lengths[np.concatenate([[0], np.cumsum(stop - first)])]
    return part.row[first], pa.array(_strings(data, np.diff(bounds))), until - first


def dictionary(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """lang, chunk, own and n: every distinct chunk, its own words and its occurrences."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang")
            for part in word_slices(batch.column("text"), WORD):
                if len(part.start):
                    row, chunk, own = _chunks(part)
                    yield pa.RecordBatch.from_arrays(
                        [lang.take(pa.array(row + part.first)), chunk, pa.array(own.astype(np.int32))],
                        names=["lang", "chunk", "own"],
                    )

    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit(UNKNOWN)).alias("lang"), F.col(f"`{text_col}`").alias("text"))
    chunks = texts.mapInArrow(parse, "lang string, chunk string, own int")
    return chunks.groupBy("lang", "chunk", "own").agg(F.count("*").alias("n"))


def _phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each word but the last few."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total = mix(total + words[k : k + count])
    return total


def _held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the filter."""
    at = hashes % np.uint64(FILTER_BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def phrase_counts(chunks: DataFrame, length: int, frequent: np.ndarray | None) -> DataFrame:
    """lang, phrase and n of the phrases of ``length`` words whose shorter parts may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            code, weight = lang.indices.to_numpy(), batch.column("n").to_numpy()
            own = batch.column("own").to_numpy()
            for part in word_slices(batch.column("chunk"), WORD):
                words, row = part.hashes(), part.row
                start = np.arange(max(0, len(words) - length + 1))
                kept = (row[start] == row[start + length - 1]) & (start - part.bounds[row[start]] < own[row[start] + part.first])
                if frequent is not None:
                    known = _held(frequent, _phrase_hashes(words, length - 1))
                    kept &= known[start] & known[start + 1]
                start = start[kept]
                if not len(start):
                    continue
                chunk = row[start] + part.first
                key = mix(_phrase_hashes(words, length)[kept] + code[chunk].astype(np.uint64))
                _, first, group = np.unique(key, return_index=True, return_inverse=True)
                total = np.zeros(len(first), dtype=np.int64)
                np.add.at(total, group, weight[chunk])
                a, b = part.start[start[first]], part.end[start[first] + length - 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        lang.dictionary.take(pa.array(code[chunk[first]])), _strings(_gathered(part.data, a, b), b - a),
                        pa.array(total),
                    ],
                    names=["lang", "phrase", "n"],
                )

    found = chunks.mapInArrow(count, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """``FILTER_BITS`` bits, of which those of the given phrases are set."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column("phrase"), WORD):
                at = _phrase_hashes(part.hashes(), length)[part.bounds[:-1]] % np.uint64(FILTER_BITS)
                bit = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bit)], names=["place", "bits"])

    set_bits = phrases.select("phrase").mapInArrow(places, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits"))
    bits, found = np.zeros(FILTER_BITS // 64, dtype=np.int64), set_bits.toArrow()
    bits[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return bits.view(np.uint64)


def _words(phrase: Column, first: int, count: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def scored(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its lowest-scoring cut: lang, phrase, size, a, l, r, n, score."""
    part = lambda name: counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = counts.where("size > 1").select(
        "lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    )
    cuts = cuts.select("*", _words(F.col("phrase"), 1, F.col("k")).alias("l_part"),
                       _words(F.col("phrase"), F.col("k") + 1, F.col("size")).alias("r_part"))
    both = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals, "lang")
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    # A product of three counts may pass 38 digits only beyond 10**11 occurrences of each.
    score = F.expr("cast(1000 as decimal(4,0)) * cast(a as decimal(15,0)) * cast(n as decimal(17,0))")
    both = both.withColumn("score", F.call_function("div", score, whole("l") * whole("r")))
    worst = F.min_by(F.struct("l", "r", "n", "score"), F.struct("score", "k"))
    return both.groupBy("lang", "phrase", "size", "a").agg(worst.alias("cut")).select("lang", "phrase", "size", "a", "cut.*")


def without_parts(found: DataFrame) -> DataFrame:
    """Phrases that some longer phrase does not account for.

    That is so where a longer one holds the phrase and occurs as often.
    """
    parts = found.where("size > 2").select(
        "lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("count")
    ).withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("count") + 1)))
    parts = parts.select("lang", _words(F.col("phrase"), F.col("first"), F.col("count")).alias("phrase"), F.col("a").alias("longer"))
    longest = parts.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return found.join(longest, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, best: int = BEST
) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase has two to five words of one piece of text (pieces end at ``.,;:!?`` and line breaks)
    and occurs ``a`` times, ``least`` or more. Cut in two, its parts occur ``l`` and ``r`` times; of
    all cuts the one with the lowest score counts. ``n`` is the number of words of the language, and
    the score is floor(1000 * a * n / (l * r)). A phrase inside a longer one that occurs as often is
    left out. A-Z is lower-cased. Null texts are empty, and a null language is ``und``; rows need no
    ids, and repeated ones count each time. An empty table gives no phrases.
    """
    chunks = stored(dictionary(docs, text_col, lang_col), "phrase-chunks")
    words = stored(phrase_counts(chunks, 1, None), "phrase-words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = words.where(F.col("n") >= least).withColumn("size", F.lit(1))
    frequent = frequent_filter(counts, 1)
    for length in range(2, LONGEST + 1):
        longer = stored(phrase_counts(chunks, length, frequent).where(F.col("n") >= least), "phrases")
        counts = counts.union(longer.withColumn("size", F.lit(length)))
        frequent = frequent_filter(longer, length)
    counts = stored(counts, "frequent-phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = without_parts(scored(counts, totals)).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return collocations(documents(spark, data_dir))

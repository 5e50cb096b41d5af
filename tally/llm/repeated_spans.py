"""Remove passages that repeat earlier ones.

Two kinds of runs of words are hashed:

* from every sentence on, the shortest run of at least two sentences and 20 words;
* 20 words from each word on whose hash is the smallest of any 8 consecutive words.

Runs with equal hashes meet across all documents; the document with the smallest id keeps the
passage, and everywhere else the words that a repeated run covers are removed. The same holds for
later repeats within one document, so a passage that follows itself shrinks to one copy.

The words that start runs of the second kind depend only on the words around them. Equal passages
hence start the same runs wherever they stand and however they are cut into sentences: of every
repeated passage of 27 words or more, all is removed but at most 7 words at each end. Only hashes
are shuffled to find repeats; a hash shared by much of the corpus is reduced in each task before it
travels. Runs count as equal if their 64-bit hashes are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import documents, id_and_text, mix, text_buffer, word_slices

LEAST_SENTENCES = 2
LEAST_WORDS = 20
#: Of so many consecutive words, the one with the smallest hash starts a run.
WINDOW = 8
WHITE_SPACE = re.compile(rb"\s")


def sentences(part) -> tuple[np.ndarray, np.ndarray]:
    """First word of each sentence of a slice, and where the sentence starts in the data.

    A sentence ends behind ``.``, ``!`` or ``?`` before white space, and at a line break; sentences
    without words belong to the one before.
    """
    data = part.data
    behind = np.append(data[1:], ord(" "))
    ends = (np.isin(data, list(b".!?")) & np.isin(behind, list(b" \t\r\n"))) | (data == ord("\n"))
    cuts = np.unique(np.concatenate([np.flatnonzero(ends) + 1, part.offsets]))
    sentence = np.searchsorted(cuts, part.start, side="right") - 1
    first_word = np.flatnonzero(np.diff(sentence, prepend=-1) > 0)
    row = part.row[first_word]
    start = cuts[sentence[first_word]]
    start[np.diff(row, prepend=-1) > 0] = part.offsets[row[np.diff(row, prepend=-1) > 0]]
    return first_word, start


def sentence_runs(part, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each run of whole sentences, and the word behind it."""
    row, word = part.row[first_word], np.append(first_word, len(part.start))
    begin = np.arange(len(first_word))
    end = np.maximum(begin + LEAST_SENTENCES, np.searchsorted(word, word[:-1] + LEAST_WORDS))
    last = np.searchsorted(row, row, side="right")
    return word[begin[end <= last]], word[end[end <= last]]


def word_runs(part, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each run that the words themselves choose, and the word behind it."""
    if len(hashes) < LEAST_WORDS:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    least = np.arange(len(windows)) + windows.argmin(axis=1)
    begin = np.unique(least[part.row[: len(windows)] == part.row[WINDOW - 1 :]])
    begin = begin[begin + LEAST_WORDS <= len(hashes)]
    begin = begin[part.row[begin] == part.row[begin + LEAST_WORDS - 1]]
    return begin, begin + LEAST_WORDS


def hashed_runs(part, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each run of a slice, in order, the word behind it and its hash."""
    hashes = part.hashes()
    runs = np.hstack([sentence_runs(part, first_word), word_runs(part, hashes)])
    # A run of both kinds must not count as a repeat of itself.
    begin, size = np.divmod(np.unique((runs[0] << 32) + runs[1] - runs[0]), 1 << 32)
    end = begin + size
    up, down = part.powers
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return begin, end, mix((sums[end] - sums[begin]) * down[begin]).view(np.int64)


def run_hashes(docs: DataFrame) -> DataFrame:
    """doc_id and run: the hash of every run of each document, once per document and slice."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for part in word_slices(batch.column("text")):
                begin, _, value = hashed_runs(part, sentences(part)[0])
                own = pa.array(part.first + part.row[begin])
                yield pa.RecordBatch.from_arrays([ids.take(own), pa.array(value)], names=["doc_id", "run"])

    return docs.mapInArrow(runs, "doc_id long, run long")


def word_border(part, word: int) -> int:
    """Where to cut before a word within a sentence: at the white space, if there is any."""
    low, high = part.end[word - 1], part.start[word]
    space = WHITE_SPACE.search(part.data[low:high].tobytes())
    return low + space.start() if space else high


def joined(text: bytes, cuts: list[int]) -> bytes:
    """The stretches of ``text`` between every two of ``cuts``, kept apart by white space."""
    left = []
    for low, high in zip(cuts[::2], cuts[1::2], strict=True):
        if piece := text[low:high]:
            if left and not left[-1][-1:].isspace() and not piece[:1].isspace():
                left.append(b" ")
            left.append(piece)
    return b"".join(left).strip()


def without_repeats(text: pa.Array, repeats: pa.Array) -> pa.Array:
    """Each text without the words that runs in ``repeats``, or its own earlier runs, cover."""
    offsets, original = text_buffer(text)
    kept, n_sentences, removed = [], [], []
    for part in word_slices(text):
        first_word, start = sentences(part)
        begin, end, value = hashed_runs(part, first_word)
        known = repeats.slice(part.first, part.texts)
        size = np.array([0 if n is None else n for n in pc.list_value_length(known).to_pylist()])
        pair = np.zeros(len(begin) + size.sum(), dtype=[("row", np.int64), ("run", np.int64)])
        pair["row"] = np.concatenate([np.repeat(np.arange(part.texts), size), part.row[begin]])
        pair["run"] = np.concatenate([known.flatten().to_numpy(zero_copy_only=False).astype(np.int64), value])
        # A run repeats if its text was told so, or met the same run before.
        _, first, which = np.unique(pair, return_index=True, return_inverse=True)
        again = (first[which] < np.arange(len(pair)))[size.sum() :]
        change = np.zeros(len(part.start) + 1, dtype=np.int64)
        np.add.at(change, begin[again], 1)
        np.add.at(change, end[again], -1)
        gone = np.cumsum(change)[:-1] > 0
        whole_gone = np.logical_and.reduceat(gone, first_word) if len(first_word) else gone
        starts = dict(zip(first_word.tolist(), start.tolist(), strict=True)) if gone.any() else {}
        bounds = part.bounds, np.searchsorted(part.row[first_word], np.arange(part.texts + 1))
        for r in range(part.texts):
            (a, b), (low, high) = (x[r : r + 2] for x in bounds)
            base, at = offsets[part.first], part.offsets[r : r + 2]
            whole = original[base + at[0] : base + at[1]].tobytes()
            if gone[a:b].any():
                edges = a + np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False))
                cuts = [
                    at[1] if w == b else starts[w] if w in starts else word_border(part, w) for w in edges.tolist()
                ]
                whole = joined(whole, [0, *(int(c - at[0]) for c in cuts), len(whole)])
            kept.append(whole.decode())
            n_sentences.append(int(high - low))
            removed.append(int(whole_gone[low:high].sum()))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(n_sentences, pa.int64()), pa.array(removed, pa.int64())],
        names=["text", "n_sentences", "n_removed"],
    )


def without_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, text without repeated spans, n_sentences, n_removed.

    ``n_removed`` counts the sentences of which no word is left; others may have lost a part. Runs are compared by their words, with A-Z lower-cased. A null text gives an empty one; texts
    without repeats come back unchanged, however long. Rows that repeat an id count as one
    document and keep the same sentences.
    """
    docs = id_and_text(docs, id_col, text_col)
    runs = run_hashes(docs)
    repeated = (
        runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last").select("run", "first", F.bitwise_not("run").alias("part"))
    )
    # Joined by another form of the hash, both sides are shuffled anew, so that Spark can split the
    # partition of a run that much of the corpus holds.
    runs = runs.withColumn("part", F.bitwise_not("run")).drop("run")
    later = runs.join(repeated, "part").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("run").alias("runs"))
    clean = F.arrow_udf(without_repeats, "struct<text: string, n_sentences: long, n_removed: long>")
    found = docs.join(later, "doc_id", "left").select("doc_id", clean("text", "runs").alias("found"))
    return found.select("doc_id", "found.*")


def without_repeated_spans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_repeated_spans(documents(spark, data_dir))

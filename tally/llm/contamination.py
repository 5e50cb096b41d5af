"""Mark documents that hold passages of benchmark items.

An item is cut into windows of 13 consecutive words (a shorter item is one window), and occurs in a
document where all words of a window follow one another. This is a set join with a containment of
one, so a single word of a window is a sufficient prefix: the rarest one, by its count in all
documents. Only document words that are some window's prefix make candidates. A candidate window
must fit between the ends of the document around that word, and is then compared word by word.

Documents are never shuffled: the windows travel to them in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import documents, id_and_text, word_slices
from tally.workspace import stored

WINDOW = 13
#: Bytes of item text that one pass over the documents looks for.
BLOCK_BYTES = 32 << 20


class ItemWindows:
    """The windows of a block of items, found by their rarest word."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int = WINDOW):
        self.ids, self.hash, self.words = ids, [], []
        start, size, item, done = [], [], [], 0
        for part in word_slices(pa.array(texts, pa.string())):
            self.hash.append(part.hashes())
            self.words += [part.word(i) for i in range(len(part.start))]
            for n, (a, b) in enumerate(zip(part.bounds[:-1], part.bounds[1:], strict=True)):
                count = max(b - a - window + 1, int(b > a))
                start += range(done + a, done + a + count)
                size += [min(window, b - a)] * count
                item += [part.first + n] * count
            done += len(part.start)
        self.hash = np.concatenate([np.zeros(0, np.uint64), *self.hash])
        self.start, self.size, self.item = (np.array(x, dtype=np.int64) for x in (start, size, item))
        self.known = np.unique(self.hash)
        self.file_under(np.zeros(len(self.known), dtype=np.int64))

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are words of items, and their numbers in ``known``."""
        if not len(self.known):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        found = np.flatnonzero(self.known[at] == hashes)
        return found, at[found]

    def file_under(self, counts: np.ndarray) -> None:
        """File each window under its word with the smallest of ``counts``."""
        rank = np.empty(len(counts), dtype=np.int64)
        rank[np.lexsort((self.known, counts))] = np.arange(len(counts))
        word = np.searchsorted(self.known, self.hash)
        best = np.full(len(self.start), len(counts), dtype=np.int64)
        self.shift = np.zeros(len(self.start), dtype=np.int64)
        for k in range(int(self.size.max(initial=0))):
            long = np.flatnonzero(self.size > k)
            better = long[rank[word[self.start[long] + k]] < best[long]]
            best[better], self.shift[better] = rank[word[self.start[better] + k]], k
        prefix = word[self.start + self.shift]
        self.by_prefix = np.argsort(prefix, kind="stable")
        self.first = np.searchsorted(prefix[self.by_prefix], np.arange(len(self.known) + 1))

    def occurrences(self, part) -> tuple[np.ndarray, np.ndarray]:
        """First word in ``part`` and number of every window that occurs there."""
        hashes, bounds = part.hashes(), part.bounds
        at, word = self.places(hashes)
        count = self.first[word + 1] - self.first[word]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        window = self.by_prefix[np.repeat(self.first[word], count) + nth]
        at = np.repeat(at, count)
        start = at - self.shift[window]
        fits = (start >= bounds[part.row[at]]) & (start + self.size[window] <= bounds[part.row[at] + 1])
        start, window = start[fits], window[fits]
        for k in range(int(self.size.max(initial=0))):
            k_th = np.minimum(k, self.size[window] - 1)
            same = hashes[start + k_th] == self.hash[self.start[window] + k_th]
            start, window = start[same], window[same]
        same = [
            all(part.word(s + k) == self.words[self.start[w] + k] for k in range(self.size[w]))
            for s, w in zip(start, window, strict=True)
        ]
        same = np.array(same, dtype=bool)
        return start[same], window[same]


def item_blocks(items: DataFrame, block_bytes: int, id_col: str, text_col: str) -> Iterator[ItemWindows]:
    """The items, read to the driver one block at a time."""
    items = items.select(F.col(f"`{id_col}`").cast("string").alias("id"), F.col(f"`{text_col}`").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    blocks = -(-size // block_bytes) or 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield ItemWindows([r.id for r in rows], [r.text for r in rows])


def word_counts(docs: DataFrame, index: ItemWindows) -> np.ndarray:
    """How often each word of the items occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.known), dtype=np.int64)
        for batch in batches:
            for part in word_slices(batch.column("text")):
                total += np.bincount(index.places(part.hashes())[1], minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["word", "n"])

    counts = np.zeros(len(index.known), dtype=np.int64)
    for r in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[r.word] = r.n
    return counts


def _hits(docs: DataFrame, index: ItemWindows, text_col: str = "text", into: str = "found") -> DataFrame:
    """``docs`` with the word runs that lie in windows of the items, and these items."""

    @F.arrow_udf("struct<n_words: long, runs: array<struct<start: long, end: long>>, items: array<string>>")
    def find(text: pa.Array) -> pa.Array:
        n_words, runs, items = [], [], []
        for part in word_slices(text):
            start, window = index.occurrences(part)
            row = part.row[start]
            found: dict[int, tuple[dict, set]] = {}
            for r, s, w in sorted(zip(row.tolist(), start.tolist(), window.tolist(), strict=True)):
                own, ids = found.setdefault(r, ([], set()))
                end = s + int(index.size[w])
                if own and s <= own[-1]["end"]:
                    own[-1]["end"] = max(end, own[-1]["end"])
                else:
                    own.append({"start": s, "end": end})
                ids.add(index.ids[index.item[w]])
            n_words += np.diff(part.bounds).tolist()
            for r in range(part.texts):
                own, ids = found.get(r, ((), ()))
                runs.append(own)
                items.append([i for i in ids if i is not None])
        run = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(runs, run), pa.array(items, pa.list_(pa.string()))],
            names=["n_words", "runs", "items"],
        )

    return docs.withColumn(into, find(F.col(f"`{text_col}`")))


def _covered(runs: Column) -> Column:
    """Number of words in a union of runs."""
    return F.aggregate(
        F.array_sort(runs),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, run: F.struct(
            F.greatest(done.end, run.end).alias("end"),
            (done.n + F.greatest(F.lit(0), run.end - F.greatest(done.end, run.start))).alias("n"),
        ),
        lambda done: done.n,
    )


def _is_contaminated(n_words: Column, n_hit: Column) -> Column:
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contaminated_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the document's words inside any occurring window, ``n_items`` the items with
    one, and ``items_sha256`` digests their sorted ids. A document is contaminated if at least a
    twentieth of its words is hit. Null and wordless texts hit nothing, on either side; of items
    without an id the words count, but they are not listed; repeated rows get equal results.
    """
    docs = id_and_text(docs, id_col, text_col)
    parts = []
    for index in item_blocks(items, block_bytes, item_id_col, item_text_col):
        index.file_under(word_counts(docs, index))
        parts.append(_hits(docs, index))
    if len(parts) == 1:
        found = parts[0].select("doc_id", "found.*")
    else:
        # Rows meet the blocks apart, so that no worker holds more than one of them.
        every = parts[0]
        for part in parts[1:]:
            every = every.union(part)
        found = every.groupBy("doc_id", F.xxhash64("text").alias("text")).agg(
            F.max("found.n_words").alias("n_words"),
            F.flatten(F.collect_list("found.runs")).alias("runs"),
            F.flatten(F.collect_list("found.items")).alias("items"),
            (F.count("*") / len(parts)).cast("int").alias("copies"),
        ).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    ids = F.array_sort(F.array_distinct("items"))
    return found.select("doc_id", "n_words", _covered(F.col("runs")).alias("n_hit"), ids.alias("ids")).select(
        "doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"),
        _is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def clean_documents(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns.

    Each row is judged by its own text where it stands, so ids may be missing or repeat.
    """
    rows, hits = docs, []
    for index in item_blocks(items, block_bytes, item_id_col, item_text_col):
        if hits:
            rows = stored(rows, "benchmark-hits")  # so that no worker holds more than one block
        index.file_under(word_counts(docs.select(F.col(f"`{text_col}`").alias("text")), index))
        hits.append(f"_benchmark_hits_{len(hits)}")
        rows = _hits(rows, index, text_col, hits[-1])
    n_hit = _covered(F.flatten(F.array(*[F.col(f"{h}.runs") for h in hits])))
    return rows.where(~_is_contaminated(F.col(f"{hits[0]}.n_words"), n_hit)).drop(*hits)


def contaminated_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return contaminated_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))

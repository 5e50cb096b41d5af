"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Texts with equal words collapse to one representative, so copies never pair with one another.
2. Representatives that agree in one band of their MinHash signatures are candidate pairs. Small
   buckets of a band are joined with themselves. Large ones, such as thousands of edited copies
   of one page, are dealt out in blocks whose tasks compare all pairs in memory and return only
   each text's number of links and what connects it, so no step puts out all pairs of a group. A
   pair counts only in the first band in which it agrees.
3. Candidates are compared a few MinHash values at a time. After each step, the posterior
   probability that the pair reaches the threshold follows from the agreements so far; the pair
   is dropped when that falls below a tolerance.
4. The true similarity of every other pair is computed from the full shingle sets.
5. Linked representatives form classes, named by their smallest document id.

With 24 bands of 4 values, a pair at the threshold misses every band once in 300,000 times, and
more similar ones less often still.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import ROW_KEY, documents, id_and_text, mix, rows_with_ids, runs_of, word_slices
from tally.operators.clusters import component_labels
from tally.workspace import run_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_VALUES = 24, 4
#: Most texts of a bucket whose pairs are joined, and bounds of a block of a larger bucket.
SMALL_BUCKET = 16
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 2_000_000
#: Pairs whose signatures are compared at once in a block.
PAIR_SLICE = 20_000
#: Values compared between two looks at the posterior, and the probability that drops a pair.
STEP, TOLERANCE = 8, 1e-6


def shingle_sets(part, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every run of ``size`` words; a shorter text is one run."""
    hashes, bounds = part.hashes(), part.bounds
    start, value = runs_of(hashes, part.row, size)
    count = np.diff(bounds)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = [int.from_bytes(_digest(hashes[bounds[r] : bounds[r + 1]])[:8], "little") for r in short]
    row = np.concatenate([part.row[start], short])
    value = np.concatenate([value, np.array(whole, dtype=np.uint64)])
    order = np.argsort(row, kind="stable")
    return row[order], value[order]


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def sketches(docs: DataFrame, values: int = BANDS * BAND_VALUES, size: int = SHINGLE) -> DataFrame:
    """doc_id, a digest of the words, the MinHash signature and the number of shingles.

    Digest and signature of a wordless text are null.
    """
    factors = mix(np.arange(1, values + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, signatures, counts = [], [], []
            for part in word_slices(batch.column("text")):
                hashes, bounds = part.hashes(), part.bounds
                row, value = shingle_sets(part, size)
                counts += np.bincount(row, minlength=part.texts).tolist()
                held, first = np.unique(row, return_index=True)
                least = np.zeros((part.texts, values), dtype=np.uint32)
                for k, factor in enumerate(factors if len(held) else ()):
                    least[held, k] = np.minimum.reduceat(value * factor, first) >> np.uint64(32)
                for r in range(part.texts):
                    some = bounds[r] < bounds[r + 1]
                    digests.append(_digest(hashes[bounds[r] : bounds[r + 1]]) if some else None)
                    signatures.append(least[r].tobytes() if some else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(signatures, pa.binary()), pa.array(counts, pa.int64()),
                ],
                names=["doc_id", "words", "signature", "n_shingles"],
            )

    return docs.mapInArrow(sketch, "doc_id long, words binary, signature binary, n_shingles long")


def banded(texts: DataFrame, bands: int = BANDS, width: int = BAND_VALUES) -> DataFrame:
    """One row per text and band: text_id, band, bucket, and the bucket's texts and shingles."""
    keys = F.array(*[
        F.xxhash64(F.lit(b), F.substring("signature", 4 * width * b + 1, 4 * width)) for b in range(bands)
    ])
    rows = texts.select("text_id", "n_shingles", F.posexplode(keys).alias("band", "bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles"))
    return rows.drop("n_shingles").join(sizes.where("texts > 1"), "bucket")


def candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs a < b of texts that meet in a small bucket, with the first band where they do."""
    small = buckets.where(F.col("texts") <= SMALL_BUCKET).select("bucket", "band", "text_id")
    other = small.select("bucket", F.col("text_id").alias("b"))
    pairs = small.withColumnRenamed("text_id", "a").join(other, "bucket").where("a < b")
    return pairs.groupBy("a", "b").agg(F.min("band").alias("band"))


def least_agreements(values: int, step: int, similarity: float, tolerance: float) -> list[int]:
    """For each look, the fewest agreements with which a pair may still reach ``similarity``.

    From a uniform prior, n values with m agreements give the similarity a Beta(m + 1, n - m + 1)
    posterior, whose tail is a sum of n + 2 binomial terms.
    """
    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * similarity**i * (1 - similarity) ** (n + 1 - i) for i in range(m + 1))

    return [
        next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in range(step, values + 1, step)
    ]


def surviving(one: np.ndarray, two: np.ndarray, band: np.ndarray | int, least: list[int]) -> np.ndarray:
    """Which pairs of signatures first agree in ``band`` and may reach the similarity."""
    left = np.arange(len(one))
    for b in range(BANDS):
        now = slice(b * BAND_VALUES, (b + 1) * BAND_VALUES)
        first = np.broadcast_to(band, len(one))[left]
        left = left[(first <= b) | (one[left, now] != two[left, now]).any(axis=1)]
    agreed = np.zeros(len(left), dtype=np.int64)
    for look, needed in enumerate(least):
        now = slice(look * STEP, (look + 1) * STEP)
        agreed = agreed + (one[left, now] == two[left, now]).sum(axis=1)
        left, agreed = left[agreed >= needed], agreed[agreed >= needed]
    return left


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(len(column), -1)


def pruned_pairs(pairs: DataFrame, texts: DataFrame, least: list[int]) -> DataFrame:
    """``pairs`` without those that are unlikely to reach the similarity."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = _signatures(batch.column("one")), _signatures(batch.column("two"))
            left = surviving(one, two, batch.column("band").to_numpy(), least)
            yield batch.select(["a", "b"]).take(pa.array(left))

    one = texts.select(F.col("text_id").alias("a"), F.col("signature").alias("one"))
    two = texts.select(F.col("text_id").alias("b"), F.col("signature").alias("two"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "band", "one", "two").mapInArrow(prune, "a long, b long")


def full_sets(docs: DataFrame, texts: DataFrame, wanted: DataFrame, size: int = SHINGLE) -> DataFrame:
    """text_id and the whole shingle set, as sorted 64-bit hashes, of the ``wanted`` texts.

    ``texts`` tells the smallest id of each text's documents. Documents with these ids are read, and
    told apart by their words, since ids may be missing or repeat.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column("text")):
                hashes, bounds = part.hashes(), part.bounds
                row, value = shingle_sets(part, size)
                ends = np.searchsorted(row, np.arange(part.texts + 1))
                sets = [np.unique(value[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                words = [_digest(hashes[a:b]) if a < b else None for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(sets, pa.binary())], names=["words", "shingles"])

    named = texts.join(wanted, "text_id", "left_semi").select("text_id", "words", "doc_id")
    found = rows_with_ids(docs, named.select("doc_id"), "doc_id").select("text").mapInArrow(collect, "words binary, shingles binary")
    return found.join(named.select("words", "text_id"), "words").dropDuplicates(["text_id"]).select("text_id", "shingles")


def linked_pairs(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``pairs`` whose sets truly reach ``similarity``, with that value."""

    @F.arrow_udf("double")
    def jaccard(one: pa.Array, two: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(one, two, strict=True):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            both = len(a) + len(b) - len(np.union1d(a, b))
            found.append(both / (len(a) + len(b) - both))
        return pa.array(found, pa.float64())

    one = sets.select(F.col("text_id").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("text_id").alias("b"), F.col("shingles").alias("two"))
    found = pairs.join(one, "a").join(two, "b").select("a", "b", jaccard("one", "two").alias("similarity"))
    return found.where(F.col("similarity") >= similarity)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    member = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, value, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[value] > 1
    order = np.argsort(value[common], kind="stable")
    member, value = member[common][order], value[common][order]
    value = np.cumsum(np.diff(value, prepend=value[:1]) > 0)
    total = np.diag([float(len(x)) for x in sets]).astype(np.float32)
    for low in range(0, int(value.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(value, [low, low + 4096])
        held = np.zeros((len(sets), 4096), dtype=np.float32)
        held[member[a:b], value[a:b] - low] = 1
        total += held @ held.T
    return total


def bucket_links(buckets: DataFrame, texts: DataFrame, sets: DataFrame, similarity: float, least: list[int]) -> DataFrame:
    """Links within large buckets, summed up: text_id, others (linked rows), root (a connected text).

    A bucket is cut into blocks of bounded size, and each two blocks meet in one task.
    """
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    dealt = (
        buckets.where(F.col("texts") > SMALL_BUCKET)
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", "band", "text_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def link(group: pa.Table) -> pa.Table:
        ids, block = group.column("text_id").to_numpy(), group.column("block").to_numpy()
        signature = _signatures(group.column("signature"))
        a, b = np.triu_indices(len(ids), 1)
        if block.min() != block.max():
            apart = block[a] != block[b]
            a, b = a[apart], b[apart]
        linked = np.zeros((len(ids), len(ids)), dtype=bool)
        held = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        size = np.array([len(x) for x in held])
        both = shared_counts(held)
        for low in range(0, len(a), PAIR_SLICE):
            i, j = a[low : low + PAIR_SLICE], b[low : low + PAIR_SLICE]
            left = surviving(signature[i], signature[j], group.column("band")[0].as_py(), least)
            i, j = i[left], j[left]
            true = both[i, j] >= similarity * (size[i] + size[j] - both[i, j])
            linked[i[true], j[true]] = linked[j[true], i[true]] = True
        others = linked @ group.column("copies").to_numpy()
        np.fill_diagonal(linked, True)
        root, before = ids, None
        while before is None or (root != before).any():
            before = root
            root = np.where(linked, root, np.iinfo(np.int64).max).min(axis=1)
        some = others > 0
        return pa.table({"text_id": ids[some], "others": others[some], "root": root[some]})

    rows = dealt.join(texts.select("text_id", "copies", "signature"), "text_id").join(sets, "text_id")
    return rows.groupBy("bucket", "low", "high").applyInArrow(link, "text_id long, others long, root long")


def _classes(docs: DataFrame, folder: str, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The words of each document, and what is known of each distinct text.

    ``docs`` holds doc_id and text. Texts have words, doc_id (the smallest one), class_id, n_links and
    ``first``, which marks one text of each class.
    """
    spark = docs.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(sketches(docs), "sketches")
    texts = stored(
        rows.where("words is not null").groupBy("words").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
            F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"),
        ).withColumn("text_id", F.monotonically_increasing_id()), "texts")
    least = least_agreements(BANDS * BAND_VALUES, STEP, similarity, TOLERANCE)
    buckets = stored(banded(texts), "buckets")
    pairs = stored(pruned_pairs(candidate_pairs(buckets), texts, least), "pairs")
    crowded = buckets.where(F.col("texts") > SMALL_BUCKET).select("text_id")
    compared = pairs.select(F.col("a").alias("text_id")).union(pairs.select("b")).union(crowded).distinct()
    sets = stored(full_sets(docs, texts, compared), "sets")
    links = stored(linked_pairs(pairs, sets, similarity).select("a", "b"), "links")
    sums = stored(bucket_links(buckets, texts, sets, similarity, least), "bucket-links")

    edges = links.union(sums.where("text_id <> root").select("root", "text_id").distinct())
    labels = component_labels(edges, []).withColumnRenamed("v", "text_id")
    copies = texts.select(F.col("text_id").alias("b"), "copies")
    linked = (
        links.union(links.select("b", "a")).join(copies, "b").select("a", "copies")
        .union(sums.select("text_id", "others"))
        .groupBy(F.col("a").alias("text_id")).agg(F.sum("copies").alias("others"))
    )
    known = texts.select("words", "text_id", "doc_id", "copies").join(labels, "text_id", "left").join(linked, "text_id", "left")
    known = known.withColumn("label", F.coalesce("label", "text_id"))
    order = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), "text_id")
    names = known.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.min_by("text_id", order).alias("first_text"))
    return rows.select("doc_id", "words"), known.join(names, "label").select(
        "words", "doc_id", "class_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        (F.col("text_id") == F.col("first_text")).alias("first"),
    )


def near_duplicates(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id and n_links.

    ``class_id`` is the smallest id among all documents connected by links, and ``n_links`` the
    number of other rows whose similarity to this one reaches the threshold, copies included.
    Words are compared with A-Z lower-cased and without punctuation. A text of one to four words
    is one shingle. Null and wordless texts link to nothing and are classes of their own. Rows
    that repeat an id or have none are grouped by their texts like all others; a class without any
    id has none. ``folder`` receives intermediate tables.
    """
    rows, texts = _classes(id_and_text(docs, id_col, text_col), folder, similarity)
    found = rows.join(texts.select("words", "class_id", "n_links"), "words", "left")
    return found.select(
        "doc_id", F.when(F.col("words").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _words_digest(text: pa.Array) -> pa.Array:
    digests = []
    for part in word_slices(text):
        hashes, bounds = part.hashes(), part.bounds
        digests += [_digest(hashes[a:b]) if a < b else None for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(digests, pa.binary())


def class_representatives(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each class, with all its columns; all wordless rows stay.

    It is a row with the smallest id of the class. Rows are told apart by id and words together, as
    ids may be null or repeat.
    """
    rows, texts = _classes(id_and_text(docs, id_col, text_col), folder, SIMILARITY)
    same = F.col("doc_id").eqNullSafe(F.col("own_id"))
    first = texts.where("first").select("words", F.col("doc_id").alias("own_id"))
    kept = rows.join(first, "words").where(same).groupBy("words", "doc_id").agg(F.count("*").alias("n"))
    key = lambda doc_id, words: F.concat_ws(" ", doc_id.cast("long"), F.hex(words))
    kept = kept.select(key(F.col("doc_id"), F.col("words")).alias(ROW_KEY), (F.col("n") > 1).alias("_repeats"))
    kept.write.parquet(f"{folder}/kept")
    kept = docs.sparkSession.read.parquet(f"{folder}/kept")

    words = F.arrow_udf(_words_digest, "binary")(F.col(f"`{text_col}`"))
    keyed = docs.withColumn("_words", words).withColumn(ROW_KEY, key(F.col(f"`{id_col}`"), F.col("_words")))
    found = keyed.join(kept, ROW_KEY, "left").where("_words is null or _repeats is not null")
    once = found.where("_words is null or not _repeats")
    if not kept.where("_repeats").isEmpty():
        once = once.union(found.where("_repeats").dropDuplicates([ROW_KEY]))
    return once.select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(documents(spark, data_dir), run_dir(spark, "near-duplicates"))

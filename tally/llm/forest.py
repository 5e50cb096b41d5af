"""Group documents whose sets of four-word shingles have a Jaccard similarity of 0.8 or more.

An LSH forest: every distinct text stands in several sorted orders, each of which starts at another
place of its MinHash signature. In an order, the texts that share the first values form a region.

1. In a region of few texts all pairs are candidates. In a crowded one the depth grows: each text is
   only compared with its neighbours in the order, which share the longest prefix with it.
2. Candidates are compared by their full shingle sets, and the linked ones form components.
3. A crowded region whose texts all lie in one component needs nothing else. Where several meet, all
   texts of different components are compared in blocks, so that no link is lost.

Orders are range-partitioned, which cuts a region of any size; a region that a border cuts counts as
crowded. Work on a group of near copies therefore grows with its size, not with its pairs. With 24
orders, a pair at the threshold shares no region once in 300,000 times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.near_dup import shared_counts, shingle_sets
from tally.llm.texts import documents, id_and_text, mix, word_slices
from tally.operators.clusters import component_labels
from tally.workspace import stored

SHINGLE = 4
#: A pair is linked if 100 * intersection >= LEAST_PERCENT * union.
LEAST_PERCENT = 80
#: Sorted orders, signature values that name a region, and bytes of a value.
ORDERS, DEPTH, VALUE = 24, 4, 4
#: Most texts of a region of which all pairs are candidates.
FEW = 16
#: Neighbours kept of each text of crowded regions, over all orders.
NEAREST = 4
#: Rows of one region that a task holds at a time.
HELD_ROWS = 20_000
#: Bounds of a block when the components in crowded regions are compared.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 500_000
#: Links that one task joins before components are sought over all tasks.
TASK_LINKS = 1_000_000

#: Every byte but those of white space is part of a word.
WORD = np.ones(256, dtype=bool)
WORD[[0x20, *range(0x09, 0x0E)]] = False


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def signed(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the words, the MinHash signature and the number of distinct shingles.

    Digest and signature of a wordless text are null.
    """
    factors = mix(np.arange(1, ORDERS * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, signatures, counts = [], [], []
            for part in word_slices(batch.column("text"), WORD):
                hashes, bounds = part.hashes(), part.bounds
                row, value = shingle_sets(part, SHINGLE)
                order = np.lexsort((value, row))
                row, value = row[order], value[order]
                new = np.ones(len(row), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
                row, value = row[new], value[new]
                counts += np.bincount(row, minlength=part.texts).tolist()
                some, first = np.unique(row, return_index=True)
                least = np.zeros((part.texts, len(factors)), dtype=np.uint32)
                for k, factor in enumerate(factors if len(some) else ()):
                    least[some, k] = np.minimum.reduceat(value * factor, first) >> np.uint64(32)
                for r in range(part.texts):
                    held = bounds[r] < bounds[r + 1]
                    digests.append(_digest(hashes[bounds[r] : bounds[r + 1]]) if held else None)
                    signatures.append(least[r].tobytes() if held else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(signatures, pa.binary()), pa.array(counts, pa.int64()),
                ],
                names=["doc_id", "words", "signature", "n_shingles"],
            )

    return docs.mapInArrow(sign, "doc_id long, words binary, signature binary, n_shingles long")


def in_orders(texts: DataFrame) -> DataFrame:
    """One row per text and order: words, its region, and the signature values that follow."""
    width = DEPTH * VALUE
    ring = F.concat("signature", F.substring("signature", 1, width))
    places = F.array(*[
        F.struct(
            F.xxhash64(F.lit(k), F.substring(ring, width * k + 1, width)).alias("region"),
            F.substring(ring, width * (k + 1) + 1, width).alias("deeper"),
        )
        for k in range(ORDERS)
    ])
    return texts.select("words", F.inline(places))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates among the sorted rows of a partition, and the regions that are open.

    A row is a pair (with ``depth`` if its region is crowded) or names an open region: a crowded one,
    or one at the partition's border.
    """
    left, right, depth, opened = [], [], [], []

    def close(rows: pa.Table, is_open: bool) -> None:
        words, n = rows.column("words").to_pylist(), len(rows)
        if is_open or n > FEW:
            opened.append(rows.column("region")[0].as_py())
        if n <= FEW:
            for one, two in combinations(words, 2):
                left.append(one), right.append(two), depth.append(None)
        else:
            values = np.frombuffer(b"".join(rows.column("deeper").to_pylist()), np.uint32).reshape(n, -1)
            shared = np.cumprod(values[1:] == values[:-1], axis=1).sum(axis=1)
            left.extend(words[:-1]), right.extend(words[1:]), depth.extend(shared.tolist())

    def found() -> pa.RecordBatch:
        none = [None] * len(opened)
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array(left + none, pa.binary()), pa.array(right + none, pa.binary()),
                pa.array(depth + none, pa.int32()), pa.array([None] * len(left) + opened, pa.int64()),
            ],
            names=["a", "b", "depth", "region"],
        )
        for done in (left, right, depth, opened):
            done.clear()
        return batch

    held, is_open = None, True
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        region = rows.column("region").to_numpy()
        if not len(region):
            continue
        start = np.flatnonzero(np.diff(region, prepend=region[0] - 1 if region[0] > 0 else region[0] + 1))
        size = np.diff(start)
        if len(size):
            close(rows.slice(0, size[0]), is_open)
            is_open = False
        for k in np.flatnonzero(size[1:] > 1) + 1:
            close(rows.slice(start[k], size[k]), False)
        held = rows.slice(start[-1])
        if len(held) > HELD_ROWS:
            close(held, True)
            held, is_open = held.slice(len(held) - 1), True
        yield found()
    if held is not None:
        close(held, True)
        yield found()


def neighbours(orders: DataFrame) -> DataFrame:
    """Pairs (a, b, depth) of neighbouring texts, and open regions."""
    ordered = orders.repartitionByRange("region", "deeper").sortWithinPartitions("region", "deeper")
    return ordered.mapInArrow(_neighbours, "a binary, b binary, depth int, region long")


def candidates(found: DataFrame) -> DataFrame:
    """Distinct pairs: all of small regions, and each text's nearest neighbours in crowded ones."""
    small = found.where("a is not null and depth is null").select("a", "b")
    crowded = found.where("depth is not null").groupBy("a", "b").agg(F.max("depth").alias("depth"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("depth"), "b"))
    nearest = crowded.withColumn("place", place).where(F.col("place") <= NEAREST).select("a", "b")
    return small.union(nearest).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _words_digest(text: pa.Array) -> pa.Array:
    digests = []
    for part in word_slices(text, WORD):
        hashes, bounds = part.hashes(), part.bounds
        digests += [_digest(hashes[a:b]) if a < b else None for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(digests, pa.binary())


def _shingles(text: pa.Array) -> pa.Array:
    sets = []
    for part in word_slices(text, WORD):
        row, value = shingle_sets(part, SHINGLE)
        ends = np.searchsorted(row, np.arange(part.texts + 1))
        sets += [np.unique(value[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.array(sets, pa.binary())


def full_sets(docs: DataFrame, texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """words and the whole shingle set, as sorted 64-bit hashes, of the texts in ``wanted``.

    Each is computed from the document that stands for its text, so copies never meet.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("row")
    rows = texts.join(wanted, "words", "left_semi").select("words", key)
    one = docs.select(key, "text", F.arrow_udf(_words_digest, "binary")("text").alias("words")).join(rows, ["words", "row"], "left_semi")
    return one.dropDuplicates(["words"]).select("words", F.arrow_udf(_shingles, "binary")("text").alias("shingles"))


def _linked(one: pa.Array, two: pa.Array) -> pa.Array:
    found = []
    for a, b in zip(one, two, strict=True):
        a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
        union = len(np.union1d(a, b))
        found.append(100 * (len(a) + len(b) - union) >= LEAST_PERCENT * union)
    return pa.array(found, pa.bool_())


def linked_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` whose full sets are similar enough."""
    one = sets.select(F.col("words").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("words").alias("b"), F.col("shingles").alias("two"))
    return pairs.join(one, "a").join(two, "b").where(F.arrow_udf(_linked, "boolean")("one", "two")).select("a", "b")


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of a task's own links, each as links of all its texts to the smallest one."""
    above: dict[bytes, bytes] = {}

    def top(text: bytes) -> bytes:
        while above.setdefault(text, text) != text:
            above[text] = text = above[above[text]]
        return text

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    if above:
        yield pa.RecordBatch.from_arrays(
            [pa.array([top(text) for text in above], pa.binary()), pa.array(list(above), pa.binary())], names=["a", "b"]
        )


def components(links: DataFrame) -> DataFrame:
    """words and label, the smallest text of its component, of every linked text.

    Tasks first shorten the chains among their own links, which saves most of the search's rounds.
    """
    stars = stored(links.coalesce(links.count() // TASK_LINKS + 1).mapInArrow(_stars, "a binary, b binary"), "forest-stars")
    return component_labels(stars, []).withColumnRenamed("v", "words")


def _labelled(texts: DataFrame, labels: DataFrame) -> DataFrame:
    return texts.join(labels, "words", "left").withColumn("label", F.coalesce("label", "words"))


def unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """crowd, words and label of the texts in open regions where several components meet.

    ``members`` holds the texts of each open region. Regions with the same smallest text are one
    crowd, as those that a group of near copies forms in different orders mostly have. ``main``
    marks the texts of a crowd's largest component.
    """
    members = _labelled(members, labels)
    mixed = members.groupBy("region").agg(
        F.min("words").alias("crowd"), F.min("label").alias("low"), F.max("label").alias("high")
    ).where("low <> high")
    crowds = members.join(mixed.select("region", "crowd"), "region").select("crowd", "words", "label").distinct()
    largest = crowds.groupBy("crowd", "label").agg(F.count("*").alias("n")).groupBy("crowd").agg(F.max_by("label", "n").alias("largest"))
    return crowds.join(largest, "crowd").select("crowd", "words", "label", (F.col("label") == F.col("largest")).alias("main"))


def links_between(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components that meet in a crowd, at least one for every two that are linked.

    Texts are dealt into blocks of bounded size. Each block outside the largest component meets every
    block of the crowd in a task; blocks within it never meet.
    """
    rows = members.join(sets, "words")
    sizes = rows.groupBy("crowd").agg(*[
        F.greatest(F.lit(1), F.ceil(F.greatest(
            F.count_if(side) / BLOCK_TEXTS, F.sum(F.when(side, F.octet_length("shingles") / 8)) / BLOCK_SHINGLES
        ))).cast("int").alias(name)
        for name, side in (("inner", F.col("main")), ("outer", ~F.col("main")))
    ])
    block = F.when(~F.col("main"), F.pmod(F.xxhash64("words"), "outer")).otherwise(F.col("outer") + F.pmod(F.xxhash64("words"), "inner"))
    others = F.sequence(F.lit(0), F.when(F.col("main"), F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)
    dealt = rows.join(sizes, "crowd").withColumn("block", block.cast("int")).withColumn("other", F.explode(others))

    def link(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        size = np.array([len(x) for x in sets])
        both = shared_counts(sets).astype(np.int64)
        label = np.unique(np.array(group.column("label").to_pylist(), dtype=object), return_inverse=True)[1]
        near = 100 * both >= LEAST_PERCENT * (size[:, None] + size - both)
        a, b = np.nonzero(near & (label[:, None] < label))
        _, first = np.unique(label[a] * len(sets) + label[b], return_index=True)
        return group.select(["words"]).take(a[first]).rename_columns(["a"]).append_column(
            "b", group.column("words").take(pa.array(b[first]))
        )

    return dealt.select(
        "crowd", "words", "label", "shingles", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    ).groupBy("crowd", "low", "high").applyInArrow(link, "a binary, b binary")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the row with that id.
    Words are separated by white space, and A-Z is lower-cased. A text of one to three words is one
    shingle. Null and wordless texts have no shingles and link to nothing. Rows that repeat an id, or
    have none, are grouped by their texts like all others; a component without any id has none.
    Other columns are ignored, whatever their names.
    """
    docs = id_and_text(docs, id_col, text_col)
    rows = stored(signed(docs), "forest-signatures")
    texts = stored(
        rows.where("words is not null").groupBy("words").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")),
        "forest-texts",
    )
    orders = in_orders(texts)
    found = stored(neighbours(orders), "forest-neighbours")
    pairs = stored(candidates(found), "forest-candidates")
    opened = found.where("region is not null").select("region").distinct()
    members = stored(orders.select("region", "words").join(opened, "region", "left_semi"), "forest-open-regions")
    compared = pairs.select(F.col("a").alias("words")).union(pairs.select("b")).union(members.select("words")).distinct()
    sets = stored(full_sets(docs, texts, compared), "forest-sets")
    links = stored(linked_pairs(pairs, sets), "forest-links")
    labels = components(links)

    apart = stored(unsettled(members, labels), "forest-unsettled")
    if not apart.isEmpty():
        more = stored(links_between(apart, sets), "forest-links")
        labels = components(links.union(more))

    labelled = _labelled(texts.select("words", "doc_id"), labels)
    names = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = rows.select("doc_id", "words", "n_shingles").join(labelled.select("words", "label").join(names, "label"), "words", "left")
    component = F.when(F.col("words").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_components(documents(spark, data_dir))

"""Near-duplicate components against all pairs of sets, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tally.llm import forest


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def components(rows):
    """(doc_id, n_shingles, component_id, kept) by comparing every two sets."""
    sets, label = [shingles(t) for _, t in rows], [i for i, _ in rows]
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return sorted((i, len(s), c, i == c) for (i, _), s, c in zip(rows, sets, label, strict=True))


def found(spark, rows, partitions=4):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, words string")
    return sorted(map(tuple, forest.near_duplicate_components(docs.repartition(partitions)).collect()))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdeéß,.", k=draw.randint(1, 6)))
    made = [[word() for _ in range(draw.choice([1, 3, 4, 30, 80]))] for _ in range(50)]
    edited = []
    for words in made:
        for edits in (1, 2, 3):
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = word()
            edited.append(copy)
    texts = [" ".join(w) for w in made + edited]
    texts += [None, "", " \n\t", "One two", "one\ttwo ", "a" * 100_000, "x y " * 20_000, texts[3], texts[3].upper()]
    return list(enumerate(texts, start=5))


def test_components_equal_those_of_all_pairs(spark, rows):
    assert found(spark, rows) == components(rows)


def test_repeated_rows_and_an_empty_table(spark, rows):
    some = rows[:20] + rows[:3]
    assert found(spark, some) == components(some)
    assert found(spark, []) == []


def test_crowded_regions_lose_no_link(spark, monkeypatch):
    """Edited copies of two pages that share much text; the pages themselves are not linked."""
    monkeypatch.setattr(forest, "BLOCK_TEXTS", 10)
    monkeypatch.setattr(forest, "NEAREST", 1)
    draw = random.Random(4)
    shared = [f"s{i}" for i in range(90)]
    rows = []
    for page in range(2):
        own = shared + [f"p{page}-{i}" for i in range(14)]
        for _ in range(45):
            copy = list(own)
            for _ in range(4):
                copy.insert(draw.randrange(len(copy)), f"e{draw.randrange(10**6)}")
            rows.append((len(rows), " ".join(copy)))
    assert found(spark, rows) == components(rows)


def test_components_that_meet_in_blocks_are_joined(spark):
    page = [f"w{i}" for i in range(200)]
    texts = [" ".join([*page[:k], f"edit{k}", *page[k:]]) for k in range(0, 60, 2)]
    digests = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = forest.signed(digests)
    sets = forest.full_sets(digests, rows, rows.select("words")).collect()
    members = [(7, r.words, r.words, i == 0) for i, r in enumerate(sets)]
    table = spark.createDataFrame(members, "crowd long, words binary, label binary, main boolean")
    links = forest.links_between(table, spark.createDataFrame(sets, "words binary, shingles binary")).collect()
    assert len({frozenset((bytes(r.a), bytes(r.b))) for r in links}) == len(texts) * (len(texts) - 1) // 2

"""Corpus operators against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tally.llm import (
    contamination, exact_dedup, languages, near_dup, personal_data, pieces, quality, repeated_spans, shards, url_rules,
)

SCHEMA = "doc_id long, text string, lang string, content string, kept string"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(300)]
    made = [" ".join(draw.choices(vocabulary, k=draw.choice([1, 3, 40, 90]))) + "." for _ in range(60)]
    near = [t.replace(" ", " zz ", 1) for t in made[:20]]
    odd = [None, "", " \n", "...", "Ünï çödé", "a" * 100_000, "x y " * 30_000, made[0], made[0] + "\t\n", made[1].upper()]
    return made + near + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(5)


def test_every_operator_takes_an_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string")
    for found in (
        exact_dedup.exact_duplicates(none), languages.document_languages(none),
        near_dup.near_duplicates(none, str(tmp_path / "near")), url_rules.judged_urls(pages),
        repeated_spans.without_repeated_spans(none), contamination.contaminated_documents(none, items),
        quality.quality_grades(none, labels), shards.byte_shards(none, str(tmp_path / "shards")),
        pieces.encoded_documents(none, pieces.default_model()), personal_data.personal_data(none),
    ):
        assert found.count() == 0


def test_exact_duplicates(docs, texts):
    rows = exact_dedup.exact_duplicates(docs).collect()
    content = lambda i: re.sub(r"[\x20\x09-\x0D]", "", texts[i] or "")
    groups = {}
    for i in [*range(len(texts)), 3]:
        groups.setdefault(content(i), []).append(i)
    for r in rows:
        own = groups[content(r.doc_id)]
        assert r.keep_id == min(own, key=lambda i: (-len(texts[i] or ""), i)) and r.group_size == len(own)
        assert r.text_sha256 == hashlib.sha256(content(r.doc_id).encode()).hexdigest()
    assert sum(r.kept for r in rows) == len(groups) and len(rows) == len(texts) + 1
    kept = exact_dedup.distinct_documents(docs)
    assert kept.count() == len(groups) and kept.columns == docs.columns


def test_distinct_documents_without_ids_or_with_repeated_ones(spark):
    rows = [(None, "one"), (None, "two"), (None, "t w o"), (None, "three"), (None, "three"), (7, "four"), (7, "five"), (7, "fi ve"), (8, "four"), (None, "five")]
    kept = exact_dedup.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, "one"), (None, "t w o"), (None, "three"), (7, "four"), (7, "fi ve")], key=str)


def test_near_duplicates(docs, texts, tmp_path):
    ids = [*range(len(texts)), 3]
    sets = []
    for i in ids:
        w = words(texts[i])
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    links, label = [0] * len(ids), list(ids)
    for a in range(len(ids)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    expected = sorted(zip(ids, label, links, strict=True))
    found = near_dup.near_duplicates(docs, str(tmp_path / "near")).collect()
    assert sorted(map(tuple, found)) == expected


def test_large_groups_of_near_copies_lose_no_link(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK_TEXTS", 20)
    page = [f"w{i}" for i in range(120)]
    made = [" ".join([*page[:k], f"edit{k}", *page[k:]]) for k in range(70)]
    rows = near_dup.near_duplicates(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), str(tmp_path / "near"))
    assert {(r.class_id, r.n_links) for r in rows.collect()} == {(0, 69)}


def test_one_document_of_each_class_stays_whatever_the_ids(spark, tmp_path):
    page = lambda name: [f"{name}{i}" for i in range(150)]
    near = lambda name, k: " ".join([*page(name)[:k], "edit", *page(name)[k:]])
    rows = [
        (5, near("b", 3)), (5, " ".join(page("a"))), (2, near("b", 60)),  # id 5 names two unrelated texts
        (None, near("c", 9)), (None, near("c", 40)), (None, " ".join(page("d"))), (None, "..."), (None, "!"), (9, None),
        (7, " ".join(page("e"))), (7, " ".join(page("e"))), (8, near("e", 5)),
    ]
    table = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, words int")
    kept = near_dup.class_representatives(table, str(tmp_path / "near"))
    assert kept.columns == table.columns
    found = sorted(r.words for r in kept.collect())
    assert found[0] == 1 and found[1] == 2 and found[2] in (3, 4) and found[3:7] == [5, 6, 7, 8] and found[7] in (9, 10) and len(found) == 8


def test_clean_documents_are_judged_by_their_own_text(spark, docs, texts):
    items = [(i, texts[i]) for i in range(0, 60, 4)]
    table = spark.createDataFrame(items, "item_id long, text string")
    bad = {r.doc_id for r in contamination.contaminated_documents(docs, table).where("contaminated").collect()}
    no_ids = docs.withColumn("content", F.col("doc_id").cast("string")).withColumn("doc_id", F.lit(None).cast("long"))
    for block_bytes in (contamination.BLOCK_BYTES, 2000):
        clean = contamination.clean_documents(no_ids, table, block_bytes=block_bytes)
        assert clean.columns == docs.columns
        assert sorted(int(r.content) for r in clean.collect()) == sorted(i for i in [*range(len(texts)), 3] if i not in bad)
    assert 0 < len(bad) < len(texts)


def test_contamination(spark, docs, texts):
    items = [(1, texts[2]), (2, " ".join(texts[5].split()[2:30])), (3, "zz"), (4, None), (5, "?"), (10, texts[5])]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contaminated_documents(docs, table).collect()
    for r in found:
        own, hit, ids = words(texts[r.doc_id]), set(), set()
        for item, text in items:
            w = words(text)
            for window in {tuple(w[k : k + 13]) for k in range(max(1, len(w) - 12))} if w else ():
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k : k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        ids.add(str(item))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(own), len(hit), len(ids), digest)
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
    in_blocks = contamination.contaminated_documents(docs, table, block_bytes=100).collect()
    assert sorted(map(tuple, in_blocks)) == sorted(map(tuple, found))


def test_url_rules(spark):
    cases = {
        "http://a.ORG/x": ("a.org", "/x", "org/", "allow"),
        "http://org": ("org", "", None, "allow"),
        "https://m.example.org/es/1?q": ("m.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", "block"),
        "https://notexample.com/de/#x": ("notexample.com", "/de/", "com/de/", "block"),
        "https://www.free-bets.example.net/": ("www.free-bets.example.net", "/", None, "block"),
        "https://m.ads-track.example.com/en/9823": ("m.ads-track.example.com", "/en/9823", None, "block"),
        "http://adserver.example.net/x": ("adserver.example.net", "/x", None, "block"),
        "http://loads.example.net/roads": ("loads.example.net", "/roads", None, "allow"),
        "https://free.bets.net?://x.org/": ("free.bets.net", "", None, "allow"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judged_urls(pages).collect()}
    assert found == dict(enumerate(cases.values()))


def test_repeated_passages_leave_all_but_the_first_document(spark):
    passage = (
        "The first sentence has quite a few words in it. The second one goes on for a while as well, with a clause. "
        "And the third one ends it here, after some more words."
    )
    rows = [(1, f"Start one. {passage} End one."), (2, f"Begin two and then {passage} End two."), (3, "Nothing of it."), (4, None)]
    found = {r.doc_id: r for r in repeated_spans.without_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1] and found[3].text == rows[2][1] and found[4].text == ""
    assert re.fullmatch(r"Begin two and then( \w+){0,7} End two\.", found[2].text) and found[2].n_removed == 2


def test_repeated_passages_are_found_wherever_sentences_end(spark):
    draw = random.Random(3)
    text = lambda n: [f"{draw.choice('abcdef')}{draw.randrange(10**6)}" for _ in range(n)]
    passages = [text(n) for n in (27, 51, 60, 90) for _ in range(20)]
    rows, own = [], {}
    for i, passage in enumerate(passages):
        before, after = text(9), text(9)
        edited = [w + "." * (k % 11 == 5) for k, w in enumerate(passage)]
        rows += [(i, " ".join([*text(5), *passage, *text(5)])), (1000 + i, " ".join([*before, *(edited if i % 2 else passage), *after]))]
        own[1000 + i] = before, passage, after
    found = {r.doc_id: r.text for r in repeated_spans.without_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, t in rows:
        if i < 1000:
            assert found[i] == t
            continue
        before, passage, after = own[i]
        left = words(found[i])
        assert left[:9] == before and left[-9:] == after
        rest = left[9:-9]
        assert any(rest == passage[:k] + passage[len(passage) - len(rest) + k :] for k in range(8) if len(rest) - k in range(8))


def test_shards_are_even_and_gapless(docs, texts, tmp_path):
    rows = shards.byte_shards(docs.where(F.coalesce(F.length("text"), F.lit(0)) < 1000), str(tmp_path / "s"), shards=3).collect()
    size = [sum(r.size for r in rows if r.shard == s) for s in range(3)]
    assert max(size) - min(size) <= 10
    for s in range(3):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 for r in rows)


def test_pieces_match_the_library_and_come_back(texts):
    import sentencepiece

    transducer = pieces.PieceTransducer.load(pieces.default_model())
    own = [t for t in texts if t] + ["  a   b ", "漢字 한 \x00\n\t", "=" * 90]
    found = transducer.encode(pa.array(own))
    assert found.to_pylist() == sentencepiece.SentencePieceProcessor(model_file=pieces.default_model()).encode(own)
    own += ["▁ a▁", None, ""]
    assert transducer.decode(transducer.encode(pa.array(own))).to_pylist() == [t or "" for t in own]


def test_personal_data_patterns():
    plain = {
        0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    draw = random.Random(2)
    parts = ["@", ".", "a", "b-", "1", "255", "256", "+", " ", "(", ")", "é", "4111 1111 1111 1111"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        expected = [(m.start(), k, m.end()) for k, p in plain.items() for m in re.finditer(p, text) if personal_data.is_valid(k, m[0])]
        assert [(s.start, s.kind, s.end) for s in personal_data.pattern_spans(text)] == sorted(expected)


def test_tagger_gradient():
    from tally.llm.tagger import Tagger

    draw = np.random.default_rng(1)
    codes, tags = draw.integers(0, 5, (6, 3)), draw.integers(0, 3, (6, 3))
    model = Tagger.blank(5, 3, size=4)
    for name in vars(model):
        setattr(model, name, getattr(model, name).astype(np.float64))

    def loss():
        score, total = model.scores(codes), 0.0
        for b in range(3):
            paths = np.array(np.meshgrid(*[range(3)] * 6)).reshape(6, -1)
            value = score[np.arange(6)[:, None], b, paths].sum(axis=0) + model.follow[paths[:-1], paths[1:]].sum(axis=0)
            own = score[np.arange(6), b, tags[:, b]].sum() + model.follow[tags[:-1, b], tags[1:, b]].sum()
            total += np.log(np.exp(value).sum()) - own
        return total

    for value, slope in zip(vars(model).values(), model.gradient(codes, tags), strict=True):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value[place] += 1e-3
        high = loss()
        value[place] -= 2e-3
        low = loss()
        value[place] += 1e-3
        assert (high - low) / 2e-3 == pytest.approx(slope[place], rel=0.02)


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    right = languages.document_languages(docs).where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98
    model = quality.fitted(*quality.rated_sample(docs, labels.where("doc_id % 3 <> 0")))
    tested = quality.graded(docs.join(labels, "doc_id").where("doc_id % 3 = 0"), model)
    good = F.expr("quality = 1 and toxic = 0")
    right = tested.groupBy(good.alias("good")).agg(F.avg(((F.col("grading.p_good") >= 0.5) == good).cast("int")).alias("right"))
    assert all(r.right > 0.9 for r in right.collect())

"""The corpus pipeline on documents, ratings and benchmark items made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_documents_with_missing_or_repeated_ids_go_through(spark, tmp_path):
    draw = random.Random(8)
    text = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(120))
    one, two, item = text(), text(), text()
    near = one.replace(" ", " edit ", 1)
    rows = [(1, one), (None, near), (5, text()), (5, text()), (None, text()), (None, two), (3, two + " "), (None, item), (2, item + " end"), (4, None)]
    tables = {
        "documents": spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, n_chars int"),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q", item)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {r.n_chars: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # One of each two copies stays (1 of rows 0 and 1, 6 with the longer text), no item, and all the rest.
    assert sorted(kept) == [0, 2, 3, 4, 6, 9]

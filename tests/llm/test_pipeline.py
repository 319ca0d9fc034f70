"""Each pipeline stage on small made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id long, _key string, hits int, doc string"


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 8))) for _ in range(words))


ITEM = prose(99, 30)
TEXTS = {1: prose(1), 2: prose(1).upper(), 3: prose(1).replace(" ", " x ", 1), 4: prose(4), 5: None, 6: "", 7: "12 34",
         8: f"{prose(8, 40)} {ITEM} {prose(9, 40)}", 9: "short", 10: "short", None: prose(10)}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "aa", None, len(t or ""), 1, "k", 0, "d") for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture()
def tables_dir(spark, scratch):
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    return scratch


@pytest.mark.parametrize("stage, left", [
    ("language", [None, 1, 2, 3, 4, 4, 8, 9, 10]), ("exact_copies", [None, 2, 3, 4, 6, 7, 8, 10]),
    ("near_copies", [None, 1, 4, 4, 5, 6, 7, 8, 9]), ("benchmark", [None, 1, 2, 3, 4, 4, 5, 6, 7, 9, 10])])
def test_stage_keeps(spark, docs, tables_dir, stage, left):
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables_dir)
    assert found.columns == docs.columns
    rows = found.collect()
    assert sorted((r["doc_id"] for r in rows), key=lambda i: i or 0) == left
    assert all(r["text"] == TEXTS[r["doc_id"]] and r["_key"] == "k" for r in rows)
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.limit(0), tables_dir).count() == 0

"""Parallel positions and per-key ranks equal a plain sort, also with a hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quintal.operators.rankings import global_position, rank_within


def sample_rows(n=3000, seed=5):
    rnd = random.Random(seed)
    keys = ["hot"] * (n // 3) + [f"k{rnd.randint(0, 200)}" for _ in range(n - n // 3)]
    rnd.shuffle(keys)
    return [(k, rnd.randint(0, 50), i) for i, k in enumerate(keys)]


def test_global_position_is_a_dense_numbering_of_the_sort(spark):
    rows = sample_rows()
    df = spark.createDataFrame(rows, "k string, v int, id long").repartition(7)
    order = [F.col("v").desc(), F.col("k").asc(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in global_position(df, order).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0], r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(expected)}


def test_rank_within_key(spark):
    rows = sample_rows(seed=9)
    df = spark.createDataFrame(rows, "k string, v int, id long").repartition(5)
    got = {r["id"]: r["rank"] for r in
           rank_within(df, "k", [F.col("v").asc(), F.col("id").asc()]).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: i for i, r in enumerate(ordered)})
    assert got == expected

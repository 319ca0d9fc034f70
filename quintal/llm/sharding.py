"""Even shards by sampled splitters.

Documents are ordered by a hash of their text, then of their id. A size-weighted
sample of these keys gives quantile boundaries, which cut the order into ranges
of nearly equal bytes; ranges that still hold too much are cut again. Exact sums
over the ranges then place every document, so shard sizes differ by about one
document however the sizes are spread.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quintal.llm.storage import RunTables
from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

ROW_OVERHEAD = 16
SAMPLE_KEYS = 20_000
RANGES = 80
OVERFULL = 2.0


def _sampled_keys(rows: DataFrame, keys: int) -> list[tuple[int, int]]:
    """About ``keys`` sort keys, drawn with a chance in proportion to size; a document larger than a step counts more than once."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    step = max(1.0, total / keys)
    draws = F.floor(F.col("size") / step + (F.pmod(F.xxhash64("text_key", "id_key", F.lit(7)), F.lit(1 << 20)) / (1 << 20)))
    drawn = rows.withColumn("draws", draws.cast("int")).where("draws > 0")
    return sorted((r[0], r[1]) for r in drawn.select("text_key", "id_key", "draws").collect() for _ in range(r[2]))


def _quantiles(sample: list[tuple[int, int]], ranges: int) -> list[tuple[int, int]]:
    return sorted({sample[len(sample) * k // ranges] for k in range(1, ranges)}) if sample else []


def _range_of(splitters: list[tuple[int, int]]) -> F.Column:
    """Number of splitters at or below a row's key."""
    texts = np.array([t for t, _ in splitters], np.int64)
    ids = np.array([i for _, i in splitters], np.int64)

    @F.pandas_udf("int")
    def lookup(text_key: pd.Series, id_key: pd.Series) -> pd.Series:
        keys, low = text_key.to_numpy(), np.searchsorted(texts, text_key, side="left")
        high = np.searchsorted(texts, keys, side="right")
        for text in np.unique(keys[high > low]):  # a text that several ranges share
            same = keys == text
            first, last = np.searchsorted(texts, text, side="left"), np.searchsorted(texts, text, side="right")
            low[same] += np.searchsorted(ids[first:last], id_key.to_numpy()[same], side="right")
        return pd.Series(low.astype(np.int32))

    return lookup("text_key", "id_key")


def shard_documents(docs: DataFrame, tables: RunTables, shards: int = 40,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document into one of ``shards`` shards of nearly equal bytes.

    A document's size is its text in UTF-8 plus 16 bytes; a null text has none.
    Equal texts stand side by side, so most share a shard; a group larger than
    a shard spreads over several. Repeated rows are placed one by one. Returns
    ``doc_id, size, text_crc32, shard, slot``, where the slots of a shard run
    from 0 without gaps. With fewer documents than shards some stay empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = tables.store(docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        (F.octet_length(body) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("text_key"), F.xxhash64(F.col(doc_id).cast("long"), body).alias("id_key")), "sizes")

    splitters = _quantiles(_sampled_keys(rows, SAMPLE_KEYS), RANGES)
    while True:
        ranged = rows.withColumn("range", _range_of(splitters))
        sums = {r["range"]: r for r in ranged.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows"),
            F.max("size").alias("largest"), F.min(F.struct("text_key", "id_key")).alias("first"),
            F.max(F.struct("text_key", "id_key")).alias("last")).collect()}
        total = sum(r["bytes"] for r in sums.values())
        overfull = [k for k, r in sums.items()
                    if r["bytes"] - r["largest"] > OVERFULL * total / RANGES and r["first"] != r["last"]]
        finer = set(splitters)
        for k in overfull:
            parts = 2 + int(sums[k]["bytes"] * RANGES // max(1, total))
            inside = _quantiles(_sampled_keys(ranged.where(F.col("range") == k), 100 * parts), parts)
            finer |= {s for s in inside if s > tuple(sums[k]["first"])} or {tuple(sums[k]["last"])}
        if len(finer) == len(splitters):
            break
        splitters = sorted(finer)

    before, bytes_before, rows_before = [], 0, 0
    for k in sorted(sums):
        before.append((k, bytes_before, rows_before))
        bytes_before += sums[k]["bytes"]
        rows_before += sums[k]["rows"]
    spark = docs.sparkSession
    offsets = spark.createDataFrame(before, "range int, bytes_before long, rows_before long")
    order = Window.partitionBy("range").orderBy("text_key", "id_key", "doc_id")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(running) - F.col("size") / 2
    placed = tables.store(
        ranged.join(F.broadcast(offsets), "range")
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(1, total))).cast("int"))
        .withColumn("position", F.col("rows_before") + F.row_number().over(order) - 1)
        .select("doc_id", "size", "text_crc32", "shard", "position"), "placed")
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))

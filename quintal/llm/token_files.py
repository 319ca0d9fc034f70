"""Token ids of a corpus in compact, checksummed files.

Documents go in ascending id order. A file is Parquet: each row is a segment of
whole documents with their ids and lengths, and their token ids in blocks coded
by :mod:`quintal.llm.id_coder`. Spark writes and reads the files, so they can
stand in any store, and a lost executor never leaves half a file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quintal.llm.id_coder import decode_blocks, encode_blocks
from quintal.llm.text_arrays import slices
from quintal.llm.word_ids import WordTokenizer
from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

SEGMENT_IDS = 512 << 10
BLOCK_IDS = 2 * SEGMENT_IDS    # most segments are one block; only long texts need more
SEGMENT = ("part int, segment int, doc_ids array<long>, lengths array<int>, n_ids long, "
           "blocks array<binary>, checksums array<long>")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, add ``end_id`` to each, and write all ids below ``path``.

    ``tokenizer_file`` is a file of the tokenizers library whose pre-tokenizer
    drops white space. It is read on the driver and sent along. Null texts are
    empty; null ids come first, and equal ids stand in the order of their texts' hashes.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(WordTokenizer(file.read()))

    def segment(part: int, number: int, doc_ids: list, lengths: list, ids: np.ndarray) -> pa.RecordBatch:
        blocks = encode_blocks(ids, BLOCK_IDS)
        return pa.RecordBatch.from_pylist([{
            "part": part, "segment": number, "doc_ids": doc_ids, "lengths": lengths, "n_ids": len(ids),
            "blocks": blocks, "checksums": [zlib.crc32(b) for b in blocks]}], schema=pa.schema([
                ("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int32())), ("n_ids", pa.int64()), ("blocks", pa.list_(pa.binary())),
                ("checksums", pa.list_(pa.int64()))]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, doc_ids, lengths, held = 0, 0, [], [], []
        for batch in batches:
            for piece in slices(batch, "text"):
                part = piece.column("part")[0].as_py()
                ids, first = tokenizer.value.encode(piece.column("text"))
                held.append(np.insert(ids, first[1:], end_id))
                doc_ids += piece.column("doc_id").to_pylist()
                lengths += (np.diff(first) + 1).tolist()
                if sum(map(len, held)) >= SEGMENT_IDS:
                    yield segment(part, number, doc_ids, lengths, np.concatenate(held))
                    number, doc_ids, lengths, held = number + 1, [], [], []
        if held:
            yield segment(part, number, doc_ids, lengths, np.concatenate(held))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` digests of every document.

    Returns ``doc_id, start, n_tokens, ids_crc32``, the last over the ids as
    little-endian 32-bit numbers. A block whose checksum doesn't fit fails the job.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if [zlib.crc32(b) for b in row["blocks"]] != row["checksums"]:
                    raise ValueError(f"damaged block in part {row['part']}, segment {row['segment']}")
                sizes = np.diff(np.append(np.arange(0, row["n_ids"], BLOCK_IDS), row["n_ids"]))
                ids = decode_blocks(row["blocks"], sizes).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                digests = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"], pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array(digests, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.schema(SEGMENT).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn(
        "part_start", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n")
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    places = files.select("part", "segment", within.alias("within")).join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.col("within")).alias("before"))
    return files.join(places, ["part", "segment"]).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")

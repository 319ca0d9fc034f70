"""Documents packed into training sequences of a fixed number of tokens.

Only a document longer than a sequence is cut. Each piece, longest first, goes
to the open sequence that leaves the sum of squares of the numbers of open
sequences per free length smallest: free lengths stay varied, so that later
pieces find one that they fill. A new sequence opens when no open one has room.

Pieces are dealt at random into groups of bounded size that are packed side by
side. What the sequences of a group of 20,000 documents leave free amounts to
about one sequence, whatever the size of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.llm.storage import RunTables
from quintal.llm.text_arrays import slices
from quintal.llm.word_ids import WordTokenizer
from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

PIECES_A_GROUP = 20_000


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place in it of each piece; lengths are 1 to ``capacity``."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_with = [[] for _ in range(capacity + 1)]  # the sequences that have so much room
    count = np.zeros(capacity + 1, np.int64)
    opened = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        rest = np.flatnonzero(count[length:])  # what each fitting room would leave
        if len(rest):
            # Moving one sequence from room r to r - length changes the sum of squares by this.
            change = 2 * (count[rest] - count[rest + length]) + 2
            if rest[0] == 0:
                change[0] = 1 - 2 * count[length]
            room = int(rest[np.argmin(change)]) + length
            number = open_with[room].pop()
            count[room] -= 1
        else:
            room, number, opened = capacity, opened, opened + 1
        sequence[piece], offset[piece] = number, capacity - room
        if room > length:
            open_with[room - length].append(number)
            count[room - length] += 1
    return sequence, offset


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, add ``end_id``, and cut what is longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``, the last over the ids as
    little-endian 32-bit numbers, and with ``with_ids`` the ``ids`` themselves. A null
    text is empty and has only its end. ``tokenizer_file`` is a file of the tokenizers
    library whose pre-tokenizer drops white space.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_json.value)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, first = tokenizer.encode(rows.column("text"))
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                sizes = np.diff(first) + 1
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[doc] - start)
                begin = (np.cumsum(sizes) - sizes)[doc] + start
                found = [ids[a:a + n] for a, n in zip(begin.tolist(), length.tolist(), strict=True)]
                columns = [rows.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                           pa.array(length), pa.array([zlib.crc32(f) for f in found], pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(found, pa.list_(pa.int64()))] * with_ids,
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns) + with_ids])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids)


def pack_pieces(pieces: DataFrame, tables: RunTables, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    The pieces of a sequence stand side by side from offset 0. Repeated rows are
    placed one by one, and equal lengths in any order. No rows need no sequences.
    """
    stored = tables.store(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = 1 + stored.count() // PIECES_A_GROUP

    def place(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows.column("_row").to_numpy())  # the same places when a task is repeated
        rows = rows.take(pa.array(order))
        sequence, offset = place_pieces(rows.column("length").to_numpy(), capacity)
        group = rows.column("_group")[0].as_py()
        return pa.table({"_row": rows.column("_row"), "sequence_id": sequence + (group << 32), "offset": offset})

    lengths = stored.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))
    placed = lengths.groupBy("_group").applyInArrow(place, "_row long, sequence_id long, offset long")
    return stored.join(placed, "_row").drop("_row")


def join_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids, doc_ids, ends`` of packed pieces with ids: one row a sequence, ready for training.

    ``ends`` holds where each piece ends, for attention masks that keep documents apart.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"),
        F.transform("parts", lambda p: p["offset"] + p["length"]).alias("ends"))

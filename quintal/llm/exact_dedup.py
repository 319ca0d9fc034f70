"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch of documents is
reduced to one row per digest, anti-joined with the index, and what is new is
appended, so later batches are compared with everything seen before without
reading any earlier text again.
"""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.llm.storage import RunTables

INDEX_COLUMNS = "digest binary, keep_id bigint, batch string"


def text_digest(text: str) -> F.Column:
    """SHA-256 of a text with A-Z in lower case; null counts as empty."""
    folded = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(folded, 256))


class DigestIndex:
    """A bucketed table of the digests of all texts taken so far.

    ``path`` holds the table's files and may be reopened by any later session;
    ``buckets`` is fixed when the index is made. Choose it so that a bucket
    (about 45 bytes a distinct text) stays below a few hundred MB.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark = spark
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({INDEX_COLUMNS}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS "
            f"LOCATION '{path}'")
        self.buckets = buckets

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, tables: RunTables, doc_id: str = "doc_id", text: str = "text",
            batch: str | None = None) -> DataFrame:
        """Decide for each document of a batch whether it stays, and remember its text.

        Of equal texts within the batch the largest id stays (null ids come
        last; of rows with the same id and text, one stays). A text that the
        index holds from an earlier batch is dropped, and ``keep_id`` names the
        document that stayed then. Name the ``batch`` if its run may be repeated
        after a failure: texts remembered under the same name count as its own, so
        the repeated run decides as the first did. Without a name every call is a
        batch of its own. Returns one row per document: ``doc_id,
        keep_id, group_size`` (within the batch), ``kept, digest, batch``. An
        empty batch returns no rows and leaves the index as it was.
        """
        batch = batch or os.path.basename(tables.path)
        rows = tables.store(
            docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_digest(text).alias("digest"))
            .withColumn("row", F.monotonically_increasing_id()), "digests")
        groups = tables.store(
            rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"),
                                       F.count("*").alias("group_size")), "groups")
        new = (groups.join(self.read().hint("merge"), "digest", "left_anti")
               .select("digest", F.col("last.doc_id").alias("keep_id"), F.lit(batch).alias("batch")))
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        held = self.read().select("digest", "keep_id", "batch")
        decided = groups.join(held.hint("merge"), "digest")
        own = F.col("batch") == batch
        return rows.join(decided, "digest").select(
            "doc_id", F.when(own, F.col("last.doc_id")).otherwise(F.col("keep_id")).alias("keep_id"), "group_size",
            (own & (F.col("row") == F.col("last.row"))).alias("kept"), "digest", "batch")


def drop_repeated_texts(docs: DataFrame, index: DigestIndex, tables: RunTables,
                        doc_id: str = "doc_id", text: str = "text", batch: str | None = None) -> DataFrame:
    """The documents that stay, with all their columns; ``batch`` as in :meth:`DigestIndex.add`.

    Copies of a text are reduced before they are shuffled, so a text that fills
    a third of the rows reaches its reducer once per task.
    """
    decisions = index.add(docs, tables, doc_id, text, batch)
    new = decisions.where("kept").select("digest")
    whole = docs.select(text_digest(text).alias("digest"), F.struct(F.col(doc_id).cast("long")).alias("rank"),
                        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    last = whole.groupBy("digest").agg(F.max_by("doc", "rank").alias("doc"))
    return last.join(new, "digest", "left_semi").select("doc.*")

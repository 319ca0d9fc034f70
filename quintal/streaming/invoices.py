"""The invoice collector as a stream over landing worklist files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.operators import invoices as inv
from quintal.runtime import read_parquet_if_exists, reuse
from quintal.sources import sinks, worklists

WORKLIST_SCHEMA = "file_name string, content string"


def worklist_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                    files_per_trigger: int | None = None) -> DataFrame:
    """Worklist files (file_name, content) arriving as parquet files in ``source_dir``."""
    reader = spark.readStream.schema(WORKLIST_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def stream_worklist_outcomes(spark: SparkSession, files: DataFrame, register: DataFrame,
                             documents: DataFrame, existing: DataFrame, store: str,
                             checkpoint: str, match: str = "exact",
                             available_now: bool = True):
    """Collect the invoices of every arriving worklist file, each file once.

    Outcomes of batch ``b`` go to ``outcomes/batch_id=b``; names saved by
    earlier batches count as taken, so the final outcomes equal one collection
    run over all files in arrival order. A replayed batch overwrites its own
    outcome folder and rewrites identical document files.
    """
    outcome_root = os.path.join(store, "outcomes")
    docs_dir = os.path.join(store, "documents")

    def collect(batch: DataFrame, batch_id: int) -> None:
        worklists.log_empty_worklists(batch)
        entries = worklists.scan_worklist(batch)
        taken = existing.select("file_name")
        earlier = read_parquet_if_exists(spark, outcome_root)
        if earlier is not None:
            saved = earlier.filter((F.col("batch_id") < batch_id) & F.col("saved_name").isNotNull())
            taken = taken.unionByName(saved.select(F.col("saved_name").alias("file_name")))
        checks = reuse(inv.document_checks(inv.lookup(entries, register, match), documents))
        names = inv.document_names(checks, documents)
        unique = inv.unique_file_names(names, taken.distinct())
        path = os.path.join(outcome_root, f"batch_id={batch_id}")
        inv.outcomes(checks, unique).write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        sinks.write_documents(spark, stored.filter(F.col("status") == "ok"), documents,
                              docs_dir, os.path.join(store, "written", f"batch_id={batch_id}"))

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(collect)
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="30 seconds")).start()
    if available_now:
        query.awaitTermination()
    return query


def read_outcomes(spark: SparkSession, store: str) -> DataFrame:
    """All outcomes written so far."""
    return spark.read.parquet(os.path.join(store, "outcomes")).select(
        "file_name", "seq", "invoice_no", "status", "saved_name", "error")

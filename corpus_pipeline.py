"""From raw documents to training ids: the corpus operators one after the other.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. :func:`run`
writes every stage's result and reads it back for the next, so a failure repeats
one stage at most.

Documents may have further columns of any name, which stay as they are. Null and
empty texts go in the first stage. Rows with a null id are kept unless their text
is dropped as a copy or for a passage; repeated rows count as copies of each
other. Of ties, the stages keep the document that their docstrings name. An
empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.llm import decontamination, exact_dedup, language_id, similar_documents, subword
from quintal.llm.storage import RunTables
from quintal.runtime import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without any letter. The languages learned from labels are for later use and drop nothing."""
    profiles = language_id.learn_profiles(docs)
    found = language_id.identify(docs.select(F.struct("*").alias("doc"), "text"), profiles)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    tables = RunTables(spark, "pipeline_exact")
    return exact_dedup.drop_repeated_texts(
        docs, exact_dedup.DigestIndex(spark, os.path.join(tables.path, "index")), tables)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar texts, keep the document that names the group."""
    found = similar_documents.find_similar_documents(docs, RunTables(spark, "pipeline_similar"))
    surplus = found.where("doc_id <> component_id").select("doc_id", "text_key").distinct()
    whole = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    return whole.join(surplus, ["doc_id", "text_key"], "left_anti").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    hits = "hits" + "_" * max(map(len, docs.columns))  # longer than any column's name
    found = decontamination.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"), hits=hits)
    return found.where(F.size(hits) == 0).drop(hits)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's SentencePiece ids, segmented with merge-dropout."""
    return subword.encode_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    tables = RunTables(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, sf_dir), name)
    return docs

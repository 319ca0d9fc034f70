"""The corpus operators applied to whole tables, with a compact result a row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    fill_in_middle,
    language_id,
    packing,
    personal_data,
    quality,
    sharding,
    similar_documents,
    source_divergence,
    subword,
    token_files,
)
from quintal.llm.storage import RunTables
from quintal.runtime import read_table


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one of its equal texts that stays."""
    tables = RunTables(spark, "exact_duplicates")
    index = exact_dedup.DigestIndex(spark, os.path.join(tables.path, "index"))
    decided = index.add(read_table(spark, tables_dir, "documents"), tables)
    return decided.select("doc_id", "keep_id", "group_size", "kept",
                          F.lower(F.hex("digest")).alias("text_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    placed = sharding.shard_documents(
        read_table(spark, tables_dir, "documents"), RunTables(spark, "document_shards"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of conversations (``conv_id, turn, role, text``), read back from their formatted form."""
    parts = turns.select("conv_id", "turn", "role", chat_format.text_part(F.col("text")).alias("parts"))
    back = chat_format.read_back(chat_format.format_conversations(parts))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def _remainder(n: int) -> F.Column:
    """CRC-32 of the id as text, modulo ``n``: which rows are held out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"))
    profiles = language_id.learn_profiles(docs.where("NOT held_out"))
    return language_id.identify(docs.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labels."""
    tables = RunTables(spark, "document_quality")
    described = tables.store(quality.describe(read_table(spark, tables_dir, "documents")), "features")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.learn(described, labels.where(_remainder(5) != 0))
    return quality.score(described, model).select(
        "doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data and the terms that reveal it, as spans in code points."""
    found = personal_data.find_personal_data(
        read_table(spark, tables_dir, "documents"), RunTables(spark, "personal_data"))

    def joined(spans: str | F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    order = F.array_sort(F.transform(F.concat("base", "revealing"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, [*personal_data.KINDS, personal_data.TERM])),
                                                    s["kind"]).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined(order).alias("spans"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each benchmark item that a document holds."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shingle count and component of near-duplicates."""
    found = similar_documents.find_similar_documents(
        read_table(spark, tables_dir, "documents"), RunTables(spark, "similar_documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def subword_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids under merge-dropout, decoded again as a check."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return subword.encode_documents(docs).select("doc_id", "piece_ids", "restored")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and digest in the token files, read back from them."""
    path = os.path.join(RunTables(spark, "token_files").path, "ids")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(spark, path)


def middle_filled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle form and of the text restored from it."""
    forms = fill_in_middle.FillInMiddle()
    filled = read_table(spark, tables_dir, "documents").select("doc_id", forms.fill("text", "doc_id").alias("filled"))
    return filled.select("doc_id", "filled.*").select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(forms.restore("output", "form"), 256).alias("restored_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    pieces = packing.cut_documents(read_table(spark, tables_dir, "documents"),
                                   os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack_pieces(pieces, RunTables(spark, "packed_documents"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's distance from the others of its language, and the terms that it overuses."""
    return source_divergence.audit_sources(
        read_table(spark, tables_dir, "documents"), RunTables(spark, "source_differences"))

"""The sink of collected documents: files in one folder."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.runtime import local_path, ship_with_tasks

WRITTEN_SCHEMA = "saved_name string, file_name string, seq bigint, invoice_no string, n_bytes bigint"


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The folder's own file system and its path there; an unknown scheme raises an error."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", folder):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), os.path.abspath(folder)


def _writer(out_dir: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _file_system(out_dir)
        store.create_dir(folder, recursive=True)
        for pdf in batches:
            sizes = []
            for name, content in zip(pdf["saved_name"], pdf["content"]):
                if not name or os.path.basename(name) != name or name in (".", ".."):
                    raise ValueError(f"not a plain file name: {name!r}")
                body = bytes(content) if content is not None else b""
                # Write aside, then rename: a retried or speculative task
                # replaces the file atomically with identical bytes.
                tmp = f"{folder}/.{uuid.uuid4().hex}"
                with store.open_output_stream(tmp) as file:
                    file.write(body)
                store.move(tmp, f"{folder}/{name}")
                sizes.append(len(body))
            yield pd.DataFrame({
                "saved_name": pdf["saved_name"], "file_name": pdf["file_name"],
                "seq": pdf["seq"], "invoice_no": pdf["invoice_no"], "n_bytes": sizes})
    return write


def documents_to_write(named: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per distinct saved name with the bytes to store.

    Several entries may share a staging name; the entry last in worklist order
    wins. ``named`` needs file_name, seq, invoice_no, saved_name and url.
    """
    last = named.groupBy("saved_name").agg(F.max_by(
        F.struct("file_name", "seq", "invoice_no", "url"),
        F.struct("file_name", "seq")).alias("w"))
    winners = last.select("saved_name", "w.file_name", "w.seq", "w.invoice_no", "w.url")
    return winners.join(documents.select("url", "content"), "url", "left")


def write_documents(spark: SparkSession, named: DataFrame, documents: DataFrame,
                    out_dir: str, manifest_dir: str) -> DataFrame:
    """Store each saved name's document bytes in ``out_dir`` and return the manifest.

    The folder must be shared by all executors: a mounted path, or a URI that
    Arrow can open (such as ``s3:`` or ``hdfs:``); others raise an error. Files
    are written by the tasks that hold the bytes; the manifest of written files
    is stored as parquet in ``manifest_dir`` and read back.
    """
    target = local_path(out_dir)
    _file_system(target)  # fail here rather than in every task
    written = documents_to_write(named, documents).mapInPandas(_writer(target), WRITTEN_SCHEMA)
    written.write.mode("overwrite").parquet(manifest_dir)
    return spark.read.parquet(manifest_dir)


ship_with_tasks(__name__)

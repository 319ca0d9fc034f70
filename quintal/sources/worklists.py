"""Invoice worklists: text files with one invoice number per line."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.functions.text import strip_or_null

log = logging.getLogger(__name__)

LINE_END = r"\r\n|\r|\n"


def _numbers(content):
    lines = F.transform(F.split(content, LINE_END, -1), strip_or_null)
    return F.filter(lines, lambda x: x != "")


def scan_worklist(files: DataFrame) -> DataFrame:
    """Ordered invoice numbers of every worklist file: (file_name, seq, invoice_no).

    Lines end at LF, CR LF or CR and lose Unicode edge whitespace; blank lines
    are skipped and ``seq`` counts the remaining lines from 0. Numbers keep
    leading zeros and prefixes and stay repeated when listed twice. Worklist
    order is (file_name, seq).
    """
    return files.select("file_name", F.posexplode(_numbers(F.col("content"))).alias(
        "seq", "invoice_no")).select(
        "file_name", F.col("seq").cast("bigint").alias("seq"), "invoice_no")


def empty_worklists(files: DataFrame) -> DataFrame:
    """Worklist files that hold no invoice number, with an error naming each file."""
    empty = files.filter(F.size(_numbers(F.col("content"))) == 0)
    return empty.select("file_name", F.concat(
        F.lit("worklist "), F.col("file_name"), F.lit(" holds no invoice number")).alias("error"))


def log_empty_worklists(files: DataFrame) -> list[str]:
    """Log and return one error per empty worklist file (one small row per file)."""
    errors = [r["error"] for r in empty_worklists(files).collect()]
    for e in errors:
        log.error(e)
    return errors


def write_worklist(entries: DataFrame, path: str) -> None:
    """Write ``invoice_no`` in order of ``seq``, one a line, as text files below ``path``."""
    entries.orderBy("seq").select("invoice_no").write.text(path)


def read_worklist_files(spark: SparkSession, path: str) -> DataFrame:
    """Worklist text files below ``path`` as ``file_name, content``, for :func:`scan_worklist`."""
    files = spark.read.option("wholetext", True).text(path)
    return files.select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
                        F.col("value").alias("content"))

"""Named jobs over raw sheet export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quintal.operators import ledger
from quintal.runtime import read_table
from quintal.sources import sheets


def sheet_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored export files."""
    return read_table(spark, tables_dir, "sheet_files")


def scan_sales_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV exports as raw text records."""
    return sheets.scan_sales_csv(sheet_files(spark, tables_dir))


def scan_sales_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON-lines exports as raw text records."""
    return sheets.scan_sales_records(sheet_files(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: missing required columns, acceptance and record count."""
    return sheets.require_columns(sheet_files(spark, tables_dir))


def sales_sheet_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ledger rows of every accepted export file.

    Files missing required columns are rejected with one logged message each,
    naming every missing column; the other files go on. Header-only files
    simply contribute no rows.
    """
    files = sheet_files(spark, tables_dir)
    sheets.log_rejections(files)
    return ledger.clean_sheet_records(sheets.raw_sheet_records(files))

"""Named jobs of the invoice collector.

Inputs are the stored worklist files, ERP result pages, fetched documents and
the listing of the output folder. ``match`` is 'exact' (the default) or
'contains', the permissive substring lookup.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.operators import invoices as inv
from quintal.runtime import new_run_dir, read_table, reuse
from quintal.sources import documents as docsrc
from quintal.sources import register as reg
from quintal.sources import sinks, worklists

OUTCOME_COLUMNS = ["file_name", "seq", "invoice_no", "status", "saved_name", "error"]


def _entries(spark, tables_dir):
    return worklists.scan_worklist(read_table(spark, tables_dir, "worklist_files"))


def _register(spark, tables_dir):
    return reg.register_rows(read_table(spark, tables_dir, "register_pages"))


def _documents(spark, tables_dir):
    return read_table(spark, tables_dir, "invoice_documents")


def scan_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered invoice numbers of every worklist file; empty files are logged as errors."""
    files = read_table(spark, tables_dir, "worklist_files")
    worklists.log_empty_worklists(files)
    return worklists.scan_worklist(files)


def register_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result pages as register rows."""
    return _register(spark, tables_dir)


def invoice_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-number lookup of every worklist entry."""
    return inv.invoice_lookup(_entries(spark, tables_dir), _register(spark, tables_dir))


def invoice_lookup_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substring lookup of every worklist entry."""
    return inv.invoice_lookup_contains(_entries(spark, tables_dir), _register(spark, tables_dir))


def attach_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was fetched for every found entry's link."""
    lookup = invoice_lookup(spark, tables_dir)
    return inv.attach_document(lookup, _documents(spark, tables_dir))


def document_checks(spark: SparkSession, tables_dir: str, match: str = "exact") -> DataFrame:
    """First failing check of every entry."""
    lookup = inv.lookup(_entries(spark, tables_dir), _register(spark, tables_dir), match)
    return inv.document_checks(lookup, _documents(spark, tables_dir)).drop("url")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every fetched document."""
    return docsrc.scan_documents(_documents(spark, tables_dir))


def first_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-page text of every successfully fetched document."""
    return docsrc.first_page_text(_documents(spark, tables_dir))


def extract_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer name and slug of every readable first page."""
    return docsrc.extract_customer(docsrc.first_page_text(_documents(spark, tables_dir)))


def url_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File name implied by every register link."""
    return reg.url_file_names(_register(spark, tables_dir))


def _names(spark, tables_dir, match):
    documents = _documents(spark, tables_dir)
    checks = reuse(inv.document_checks(
        inv.lookup(_entries(spark, tables_dir), _register(spark, tables_dir), match), documents))
    return checks, inv.document_names(checks, documents)


def document_names(spark: SparkSession, tables_dir: str, match: str = "exact") -> DataFrame:
    """Intended file name of every collectable entry."""
    return _names(spark, tables_dir, match)[1].drop("url")


def unique_file_names(spark: SparkSession, tables_dir: str, match: str = "exact") -> DataFrame:
    """Final unique file name of every collectable entry."""
    names = _names(spark, tables_dir, match)[1]
    return inv.unique_file_names(names, read_table(spark, tables_dir, "existing_files"))


def collect_invoices(spark: SparkSession, entries: DataFrame, register: DataFrame,
                     documents: DataFrame, existing: DataFrame, run_dir: str,
                     match: str = "exact") -> DataFrame:
    """Run the collector over worklist entries and store everything under ``run_dir``.

    Outcomes (with each entry's link) are stored first, which cuts the lineage:
    the document write and the summary then read that small table instead of
    recomputing the lookup. Layout: ``outcomes/``, ``documents/`` (the files),
    ``written/`` (their manifest) and ``run_summary/``.
    """
    checks = reuse(inv.document_checks(inv.lookup(entries, register, match), documents))
    names = inv.document_names(checks, documents)
    unique = inv.unique_file_names(names, existing)
    outcome_path = os.path.join(run_dir, "outcomes")
    inv.outcomes(checks, unique).write.mode("overwrite").parquet(outcome_path)
    stored = spark.read.parquet(outcome_path)
    sinks.write_documents(spark, stored.filter(F.col("status") == "ok"), documents,
                          os.path.join(run_dir, "documents"), os.path.join(run_dir, "written"))
    inv.run_summary(stored).write.mode("overwrite").parquet(os.path.join(run_dir, "run_summary"))
    return stored.select(*OUTCOME_COLUMNS)


def invoice_collection_run(spark: SparkSession, tables_dir: str, match: str = "exact",
                           run_dir: str | None = None) -> DataFrame:
    """The whole collector; returns one outcome per worklist entry."""
    files = read_table(spark, tables_dir, "worklist_files")
    worklists.log_empty_worklists(files)
    return collect_invoices(
        spark, worklists.scan_worklist(files), _register(spark, tables_dir),
        _documents(spark, tables_dir), read_table(spark, tables_dir, "existing_files"),
        run_dir or new_run_dir(spark, "invoice_collection_run"), match)


def write_documents(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                    match: str = "exact") -> DataFrame:
    """Store every collected document under its unique name; returns the manifest."""
    run_dir = run_dir or new_run_dir(spark, "write_documents")
    names = _names(spark, tables_dir, match)[1]
    unique = inv.unique_file_names(names, read_table(spark, tables_dir, "existing_files"))
    named = unique.join(names.select("file_name", "seq", "url"), ["file_name", "seq"])
    return sinks.write_documents(spark, named, _documents(spark, tables_dir),
                                 os.path.join(run_dir, "documents"),
                                 os.path.join(run_dir, "written"))


def _outcomes(spark, tables_dir, match):
    checks, names = _names(spark, tables_dir, match)
    unique = inv.unique_file_names(names, read_table(spark, tables_dir, "existing_files"))
    return inv.outcomes(checks, unique)


def run_summary(spark: SparkSession, tables_dir: str, match: str = "exact") -> DataFrame:
    """Collected and failed counts of a collection run."""
    return inv.run_summary(document_checks(spark, tables_dir, match))


def failure_reasons(spark: SparkSession, tables_dir: str, match: str = "exact") -> DataFrame:
    """Failed outcomes per reason."""
    return inv.failure_reasons(document_checks(spark, tables_dir, match))


def register_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers listed more than once in the stored result pages."""
    return inv.register_duplicates(_register(spark, tables_dir))


def invoice_link_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register rows under whose number a run would store another invoice's document."""
    return inv.invoice_link_mismatches(_register(spark, tables_dir))


def missing_invoice_worklist(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The next worklist: registered invoices without a document yet, also written as worklist text."""
    missing = reuse(inv.missing_invoices(
        _register(spark, tables_dir), read_table(spark, tables_dir, "existing_files")))
    worklists.write_worklist(missing, out_dir or new_run_dir(spark, "missing_invoice_worklist"))
    return missing

"""Named streaming jobs, run to completion over the stored tables.

Each job streams a table of the tables folder as its source (``availableNow``
trigger), keeps its checkpoint and output in a fresh folder below the shared
checkpoint folder, and returns what the sink holds once the whole table has
been read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quintal.plans.ledger_store import LEDGER_SCHEMA
from quintal.plans.report import KPI_SCHEMA
from quintal.runtime import new_run_dir, read_table
from quintal.sources import register as reg
from quintal.sources.snapshots import Snapshots
from quintal.streaming import invoices as sinv
from quintal.streaming import sales as ss


def _table_source(tables_dir: str, name: str) -> str:
    """A stream source for one table, whether it is a single file or a folder of part files.

    A stream only takes folders or patterns, so the table's path is written as a pattern.
    """
    return os.path.join(tables_dir, f"{name}.parque[t]")


def _rows(spark, tables_dir):
    return ss.deliveries_stream(spark, _table_source(tables_dir, "deliveries"))


def stream_clean_sales(spark: SparkSession, tables_dir: str, store: str | None = None):
    """Cleaned rows appended to a stored ledger as they arrive."""
    store = store or new_run_dir(spark, "stream_clean_sales")
    sink = os.path.join(store, "ledger")
    ss.stream_clean_sales(spark, _rows(spark, tables_dir), sink, os.path.join(store, "_checkpoint"))
    return spark.read.schema(LEDGER_SCHEMA).parquet(sink)


def stream_weekly_trend(spark: SparkSession, tables_dir: str, store: str | None = None):
    """Weekly filtered sales kept current over the row feed."""
    store = store or new_run_dir(spark, "stream_weekly_trend")
    out = os.path.join(store, "trend")
    ss.stream_weekly_trend(spark, _rows(spark, tables_dir), out, os.path.join(store, "_checkpoint"))
    return spark.read.parquet(out).select("week_label", "week_start", "sales")


def stream_weekly_kpis_approx(spark: SparkSession, tables_dir: str, store: str | None = None):
    """Weekly sales, movements and approximate distinct customers over the row feed."""
    store = store or new_run_dir(spark, "stream_weekly_kpis_approx")
    out = os.path.join(store, "kpis")
    ss.stream_weekly_kpis_approx(spark, _rows(spark, tables_dir), out,
                                 os.path.join(store, "_checkpoint"))
    return spark.read.parquet(out).select("week_label", "week_start", "sales", "movements",
                                          "customers_approx")


def report_snapshot_refresh(spark: SparkSession, tables_dir: str, store: str | None = None):
    """The whole report republished at each trigger; returns its week-over-week KPIs."""
    store = store or new_run_dir(spark, "report_snapshot_refresh")
    ss.report_snapshot_refresh(spark, _rows(spark, tables_dir), store,
                               os.path.join(store, "_checkpoint"),
                               priority_products=read_table(spark, tables_dir, "priority_products"))
    kpis = Snapshots(spark, os.path.join(store, "report")).read("kpi_week_over_week", schema=KPI_SCHEMA)
    return spark.createDataFrame([], KPI_SCHEMA) if kpis is None else kpis


def stream_worklist_outcomes(spark: SparkSession, tables_dir: str, store: str | None = None,
                             match: str = "exact") -> DataFrame:
    """Invoice outcomes of every worklist file, collected as the files arrive."""
    store = store or new_run_dir(spark, "stream_worklist_outcomes")
    files = sinv.worklist_stream(spark, _table_source(tables_dir, "worklist_files"))
    sinv.stream_worklist_outcomes(
        spark, files, reg.register_rows(read_table(spark, tables_dir, "register_pages")),
        read_table(spark, tables_dir, "invoice_documents"),
        read_table(spark, tables_dir, "existing_files"), store,
        os.path.join(store, "_checkpoint"), match)
    return sinv.read_outcomes(spark, store)

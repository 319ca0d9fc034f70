"""Structured Streaming forms of the ledger and the weekly report.

Sources are folders of parquet sheet exports: every new file is a new batch of
exported rows. Progress lives in a checkpoint folder, so a stopped query
restarts where it left off. Sinks are either the exactly-once parquet file
sink, or ``foreachBatch`` writes keyed by the batch id, so a batch replayed
after a failure overwrites its own output instead of adding to it.

There is no watermark: late rows update the week they belong to, as in the
batch report. State is one row per week (the trend, the KPI sketches); the
refreshed report keeps sums in files instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.operators import kpis, ledger
from quintal.operators.summaries import customer_sums, product_sums
from quintal.operators.weeks import with_week_fields
from quintal.plans.ledger_store import write_ledger
from quintal.plans.report import build_report
from quintal.streaming.batch_sums import BatchSums

DELIVERIES_SCHEMA = (
    "delivery_date string, customer string, product string, amount string, seller string, "
    "product_override string, note string, exported_at timestamp_ntz"
)

# Ledger columns that the refreshed report sums or groups by.
SUMMED_COLUMNS = ["week_start", "seller", "customer_key", "customer", "delivery_date", "product_base", "amount"]


def deliveries_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                      files_per_trigger: int | None = None) -> DataFrame:
    """Sheet rows as a stream of parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(DELIVERIES_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _run(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="30 seconds")).start()
    if available_now:
        query.awaitTermination()
    return query


def stream_clean_sales(spark: SparkSession, rows: DataFrame, sink_dir: str, checkpoint: str,
                       available_now: bool = True):
    """Clean arriving rows and append them to a parquet ledger (exactly once)."""
    writer = (ledger.clean_sales(rows).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", sink_dir)
              .outputMode("append"))
    return _run(writer, available_now)


def _overwrite(path: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return publish


def stream_weekly_trend(spark: SparkSession, rows: DataFrame, published: str, checkpoint: str,
                        available_now: bool = True):
    """Keep filtered weekly sales current; the whole table is republished per trigger."""
    trend = with_week_fields(ledger.select_sellers(ledger.clean_sales(rows)).groupBy(
        "week_start").agg(F.sum("amount").cast(ledger.SUM_TYPE).alias("sales")))
    writer = (trend.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite(published)))
    return _run(writer, available_now)


def stream_weekly_kpis_approx(spark: SparkSession, rows: DataFrame, published: str,
                              checkpoint: str, rsd: float = 0.01, available_now: bool = True):
    """Weekly sales and movements (exact) with approximate distinct customers.

    Exact distinct counts would keep every customer key in state; a
    HyperLogLog++ sketch per week keeps a few kilobytes instead.
    """
    weekly = with_week_fields(ledger.select_sellers(ledger.clean_sales(rows)).groupBy(
        "week_start").agg(
        F.sum("amount").cast(ledger.SUM_TYPE).alias("sales"),
        F.count(F.lit(1)).alias("movements"),
        F.approx_count_distinct("customer_key", rsd).alias("customers_approx"),
    ))
    writer = (weekly.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite(published)))
    return _run(writer, available_now)


def report_snapshot_refresh(spark: SparkSession, rows: DataFrame, store: str, checkpoint: str,
                            sellers: list[str] | None = None, available_now: bool = True,
                            priority_products: DataFrame | None = None):
    """Keep the whole weekly report current over every row received so far.

    Each trigger cleans its own rows once, into a folder below ``ledger/``, reduces
    them to sums per week, seller and customer or product, adds these to those of earlier triggers, and publishes every table
    for the newest week below ``report/`` from the sums. Earlier ledger rows are
    never read again, and late rows restate their weeks. The stream itself keeps
    no state.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        path = os.path.join(store, "ledger", f"batch={batch_id}")
        cleaned = ledger.clean_sales(batch).select(*SUMMED_COLUMNS)
        write_ledger(cleaned, path)
        rows = session.read.schema(cleaned.schema).parquet(path)
        sums = BatchSums(session, os.path.join(store, "sums")).add(batch_id, {
            "customers": (customer_sums(rows), customer_sums), "products": (product_sums(rows), product_sums),
            "diagnostics": (ledger.load_diagnostics(session, batch, rows), DataFrame.distinct)})
        build_report(session, sums["customers"], sums["diagnostics"].distinct(), priority_products,
                     os.path.join(store, "report"), sellers=sellers, by_week=False, product_rows=sums["products"])

    writer = (rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh))
    return _run(writer, available_now)

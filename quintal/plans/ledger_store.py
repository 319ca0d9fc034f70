"""A stored copy of the cleaned ledger, partitioned by week and updated incrementally.

Layout under the store folder::

    ledger/week_start=YYYY-MM-DD/   cleaned rows of one week (parquet)
    _staging/<run_id>/              full new content of the weeks a run touches, not yet split
    _runs/<run_id>/                 pending marker: run id, new watermark, staging path
    _commits/<run_id>/              commit marker, written after the weeks are replaced

A run takes the source rows exported after the last committed watermark,
writes the complete new content of every week they touch to staging (stored
rows up to the watermark plus the new rows), records the run as pending, then
replaces just those week partitions with a dynamic partition overwrite and
commits. A run that stopped after staging is finished from its staging copy
by the next run, so no week is ever left partial or doubled.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quintal.operators import ledger as lg
from quintal.runtime import new_run_dir, read_parquet_if_exists, read_table

RUN_SCHEMA = "run_id string, watermark timestamp_ntz, staging string"


LEDGER_SCHEMA = (
    "delivery_date date, customer string, customer_key string, product string, "
    "product_base string, amount decimal(20,4), seller string, iso_year int, iso_week int, "
    "week_label string, week_start date, note string, exported_at timestamp_ntz"
)


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Write the ledger rows of one run or batch, in the order in which they come.

    One pass without a shuffle or a sort, so a task holds no more than a few rows
    however large its input is. Exports come in time order, so filters on the week
    still skip most of the other weeks' row groups.
    """
    ledger.write.mode("overwrite").parquet(path)


def stored_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The ledger rows of a store; a filter on ``week_start`` reads only those weeks' partitions."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(os.path.join(store, "ledger")).select(
        *lg.LEDGER_COLUMNS)


def _replace_weeks(staged: DataFrame, ledger_dir: str) -> None:
    """Write the staged weeks in a folder each, in files of even size however busy a week is.

    A task sorts its rows by week. Rebalanced rows are few enough for that, while
    a scan task may read many weeks' files at once.
    """
    (staged.hint("rebalance", "week_start").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("week_start").parquet(ledger_dir))


def _finish_pending(spark: SparkSession, store: str, schema: StructType) -> None:
    """Replace the weeks of a run that was recorded but not committed; a run may hold no dated row."""
    runs = read_parquet_if_exists(spark, os.path.join(store, "_runs"), RUN_SCHEMA, True)
    if runs is None:
        return
    commits = read_parquet_if_exists(spark, os.path.join(store, "_commits"), "run_id string",
                                     True)
    pending = runs if commits is None else runs.join(commits, "run_id", "left_anti")
    for r in pending.collect():  # at most the one run that was interrupted
        _replace_weeks(spark.read.schema(schema).parquet(r["staging"]), os.path.join(store, "ledger"))
        spark.createDataFrame([(r["run_id"],)], "run_id string").write.mode("overwrite").parquet(
            os.path.join(store, "_commits", r["run_id"]))


def _watermark(spark: SparkSession, store: str):
    runs = read_parquet_if_exists(spark, os.path.join(store, "_runs"), RUN_SCHEMA, True)
    if runs is None:
        return None
    return runs.agg(F.max("watermark")).first()[0]


def update_ledger_store(spark: SparkSession, deliveries: DataFrame, store: str) -> DataFrame:
    """Add newly exported rows to the week-partitioned store; returns per-week totals."""
    schema = lg.clean_sales(deliveries).schema
    _finish_pending(spark, store, schema)
    ledger_dir = os.path.join(store, "ledger")
    newest_stored = _watermark(spark, store)
    # As text, so that neither Python's nor the session's time zone shifts it.
    watermark = None if newest_stored is None else F.lit(str(newest_stored)).cast("timestamp_ntz")
    new = deliveries if watermark is None else deliveries.filter(
        F.col("exported_at") > watermark)
    newest = new.agg(F.max("exported_at")).first()[0]
    if newest is not None:
        run_id = uuid.uuid4().hex
        cleaned = lg.clean_sales(new)
        stored = read_parquet_if_exists(spark, ledger_dir)
        if stored is not None:
            touched = cleaned.select("week_start").distinct()
            kept = stored.join(touched, "week_start", "left_semi").filter(
                F.col("exported_at") <= watermark)
            cleaned = cleaned.unionByName(kept.select(*lg.LEDGER_COLUMNS))
        staging = os.path.join(store, "_staging", run_id)
        write_ledger(cleaned, staging)
        spark.createDataFrame([(run_id, newest, staging)], RUN_SCHEMA).write.mode(
            "overwrite").parquet(os.path.join(store, "_runs", run_id))
        _finish_pending(spark, store, schema)
    return stored_weeks(spark, store)


def stored_weeks(spark: SparkSession, store: str) -> DataFrame:
    """Rows and sales of every stored week."""
    stored = read_parquet_if_exists(spark, os.path.join(store, "ledger"))
    if stored is None:
        return spark.createDataFrame(
            [], "week_start date, week_label string, rows bigint, sales decimal(30,4)")
    return stored.groupBy("week_start", "week_label").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(lg.SUM_TYPE).alias("sales"))


def ledger_week_partitions(spark: SparkSession, tables_dir: str,
                           store: str | None = None) -> DataFrame:
    """Bring a week-partitioned ledger store up to date with the deliveries table."""
    store = store or new_run_dir(spark, "ledger_week_partitions")
    return update_ledger_store(spark, read_table(spark, tables_dir, "deliveries"), store)

"""Steps over every ledger row must not gather, sort or parse more of it in one task than needed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quintal.functions import numbers
from quintal.operators import comparisons, ledger, summaries
from quintal.operators.weeks import ChosenWeek
from quintal.plans import ledger_store
from quintal.streaming import sales as ss


@pytest.fixture()
def sheet(spark, scratch):
    """The folder of a table in one file: deliveries made up for the test, in eight weeks, latest first."""
    date = F.date_format(F.date_sub(F.lit("2022-03-01").cast("date"), (F.col("id") / 8).cast("int")), "dd/MM/yyyy")
    spark.range(400).coalesce(1).select(
        date.alias("delivery_date"), F.format_string("Cliente %d", F.col("id") % 90).alias("customer"),
        F.lit("TOMATE").alias("product"), F.col("id").cast("string").alias("amount"), F.lit("Ana").alias("seller"),
        F.lit("TOMATE").alias("product_override"), F.lit("").alias("note"),
        F.lit("2022-03-02").cast("timestamp_ntz").alias("exported_at")).write.parquet(os.path.join(scratch, "rows"))
    return os.path.join(scratch, "rows")


def scan_stage(df) -> str:
    """The part of the plan that runs in the tasks that read the table."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]


def test_a_filter_on_the_date_takes_few_steps_over_its_text(spark, sheet):
    plan = ledger.clean_sales(spark.read.parquet(sheet)).select("week_start")._jdf.queryExecution().optimizedPlan().toString()
    condition = plan.split("Filter ")[1].split("+- Relation")[0]
    assert 1 <= condition.count("delivery_date#") <= 2


def test_an_amount_is_read_in_one_step_over_its_text(spark, sheet):
    parsed = spark.read.parquet(sheet).select(numbers.parse_amount(F.col("amount")).alias("parsed"))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("+- Relation")[0].count("amount#") == 1


def test_copies_are_counted_after_the_shuffle(spark, sheet):
    assert "Aggregate" not in scan_stage(ledger.repeated_rows(spark.read.parquet(sheet)))


def test_the_audit_counts_copies_after_the_shuffle(spark, sheet):
    assert "Aggregate" not in scan_stage(ledger.cleaning_audit(spark, spark.read.parquet(sheet)))


def test_earliest_spellings_are_found_without_sorting_the_ledger(spark, sheet):
    rows = ledger.clean_sales(spark.read.parquet(sheet))
    for found in (comparisons.customer_first_name(rows), comparisons.customer_comparison(rows, ChosenWeek("", None, None, None)),
                  summaries.customer_sums(rows)):
        assert "Sort" not in scan_stage(found)


def test_a_ledger_is_written_in_the_order_of_its_rows(spark, sheet, scratch):
    rows = ledger.clean_sales(spark.read.parquet(sheet))
    ledger_store.write_ledger(rows, os.path.join(scratch, "ledger"))
    stored = [r["amount"] for r in spark.read.parquet(os.path.join(scratch, "ledger")).select("amount").collect()]
    assert stored == sorted(stored) and len(stored) == 400


def test_weeks_read_by_one_task_are_replaced_by_several(spark, sheet, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with weeks of many rows
    try:
        ledger_store._replace_weeks(ledger.clean_sales(spark.read.parquet(sheet)), os.path.join(scratch, "weeks"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = {name[:10] for _, _, names in os.walk(os.path.join(scratch, "weeks")) for name in names if name.startswith("part-")}
    assert len(tasks) > 1


def test_a_refresh_parses_each_row_once(spark, sheet, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(seller):
        read.add(1)
        return seller

    rows = ss.deliveries_stream(spark, sheet).withColumn("seller", F.udf(counted, "string")("seller"))
    ss.report_snapshot_refresh(spark, rows, os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint"))
    assert read.value == 400

"""Inputs as large installations have them: long fields, tables in many files, other time zones."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from datasets import data_dir
from quintal.functions import documents as doc
from quintal.operators import invoices as inv
from quintal.operators import ledger
from quintal.plans import ledger_store, sales, streams
from quintal.runtime import read_table
from quintal.sources import sheets, sinks


def test_a_csv_field_may_be_very_long(spark):
    note = "x" * 200_000
    content = f'Fecha entrega,Cliente,Producto,Total producto,Zona\n01/02/2024,Ana,TOMATE,5,"{note}"\n'
    files = spark.createDataFrame([("a.csv", "csv", content)], "file_name string, file_format string, content string")
    assert [r["customer"] for r in sheets.scan_sales_csv(files).collect()] == ["Ana"]


def test_json_numbers_keep_their_text(spark):
    content = '{"Cliente": "Ana", "Total producto": 1.50}\n{"Cliente": "Eva", "Total producto": 12345678.9}\n'
    files = spark.createDataFrame([("a.jsonl", "jsonl", content)], "file_name string, file_format string, content string")
    assert [r["amount"] for r in sheets.scan_sales_records(files).orderBy("record_no").collect()] == ["1.50", "12345678.9"]


def test_streams_read_tables_of_many_files(spark, scratch):
    for name in ("deliveries", "worklist_files", "register_pages", "invoice_documents", "existing_files"):
        read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert streams.stream_clean_sales(spark, scratch).count() == sales.clean_sales(spark, scratch).count() > 0
    trend = sales.weekly_trend(spark, scratch)
    columns = ["week_start", "sales"]
    assert_same_rows(rows_of_spark(streams.stream_weekly_trend(spark, scratch), columns), rows_of_spark(trend, columns))
    assert streams.stream_worklist_outcomes(spark, scratch).count() > 0


def test_ledger_store_takes_a_run_without_dated_rows(spark, scratch):
    raw = read_table(spark, data_dir("sf0.001"), "deliveries")
    early = raw.where("exported_at < timestamp_ntz'2023-01-01'")
    undated = raw.limit(3).withColumn("delivery_date", F.lit("sin fecha")).withColumn(
        "exported_at", F.lit("2023-01-01 00:00:00").cast("timestamp_ntz"))
    late = raw.where("exported_at > timestamp_ntz'2023-01-01'")
    store = os.path.join(scratch, "store")
    for rows in (undated.withColumn("exported_at", F.lit("2020-01-01").cast("timestamp_ntz")), early, undated, late):
        weeks = ledger_store.update_ledger_store(spark, rows, store)
    assert weeks.agg(F.sum("rows")).first()[0] == ledger.clean_sales(early.union(late)).count()


def test_ledger_store_ignores_the_time_zone_of_python(spark, scratch, monkeypatch):
    first = read_table(spark, data_dir("sf0.001"), "deliveries").where("delivery_date LIKE '__/__/2023'").limit(1)
    at = dt.datetime(2023, 5, 1, 12)
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        for hour in range(3):
            rows = first.withColumn("exported_at", F.lit(str(at + dt.timedelta(hours=hour))).cast("timestamp_ntz"))
            weeks = ledger_store.update_ledger_store(spark, rows, os.path.join(scratch, "store"))
    finally:
        monkeypatch.undo()
        time.tzset()
    assert [r["rows"] for r in weeks.collect()] == [3]


def test_documents_go_to_the_folder_asked_for(spark, scratch):
    name = "n" * 236 + ".pdf"
    named = spark.createDataFrame([("w.txt", 1, "123", name, "u")],
                                  "file_name string, seq bigint, invoice_no string, saved_name string, url string")
    body = spark.createDataFrame([("u", bytearray(b"body"))], "url string, content binary")
    target = os.path.join(scratch, "out")
    sinks.write_documents(spark, named, body, f"file://{target}", os.path.join(scratch, "manifest"))
    with open(os.path.join(target, name), "rb") as file:
        assert file.read() == b"body"
    with pytest.raises(Exception, match="(?i)scheme|filesystem|protocol"):
        sinks.write_documents(spark, named, body, "nowhere://bucket/out", os.path.join(scratch, "manifest2"))


def test_the_link_is_the_href_attribute(spark):
    row = spark.createDataFrame([('<td>1</td><a data-href="no" href="a?x=1&amp;y=&lt;2">',)], "h string")
    assert row.select(doc.first_link(F.col("h"))).first()[0] == "a?x=1&y=&lt;2"

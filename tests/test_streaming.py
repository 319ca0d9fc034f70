"""Streaming jobs equal their batch forms, also across a restart from the checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from datasets import data_dir
from quintal.operators import comparisons, kpis, ledger, weeks
from quintal.plans import invoices as inv_plans
from quintal.plans.ledger_store import LEDGER_SCHEMA
from quintal.runtime import read_table
from quintal.sources import register
from quintal.sources.snapshots import Snapshots
from quintal.streaming import invoices as sinv
from quintal.streaming import sales as ss
from quintal.streaming.batch_sums import BatchSums


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """The odd deliveries table cut into four export files by exported_at."""
    raw = read_table(spark, data_dir("odd"), "deliveries")
    cuts = [r[0] for r in raw.select(F.percentile_approx("exported_at", [0.25, 0.5, 0.75]))
            .collect()][0]
    folder = str(tmp_path_factory.mktemp("feed"))
    bounds = [None, *cuts, None]
    parts = []
    for i in range(4):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("exported_at") > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("exported_at") <= F.lit(bounds[i + 1]))
        path = os.path.join(folder, f"part{i}")
        raw.filter(cond).coalesce(1).write.parquet(path)
        parts.append(path)
    return raw, parts


def landing(parts, upto, folder):
    """Move export files into a landing folder, the first ``upto`` of them."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(folder, f"{i}-{f}")):
                os.link(os.path.join(p, f), os.path.join(folder, f"{i}-{f}"))
    return folder


def test_clean_sales_stream_restarts_without_duplicates(spark, feed, scratch):
    raw, parts = feed
    src, sink, ckpt = (os.path.join(scratch, n) for n in ("src", "sink", "ckpt"))
    landing(parts, 2, src)
    ss.stream_clean_sales(spark, ss.deliveries_stream(spark, src, files_per_trigger=1), sink, ckpt)
    landing(parts, 4, src)
    ss.stream_clean_sales(spark, ss.deliveries_stream(spark, src, files_per_trigger=1), sink, ckpt)
    got = spark.read.schema(LEDGER_SCHEMA).parquet(sink)
    want = ledger.clean_sales(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_weekly_trend_stream_equals_batch(spark, feed, scratch):
    raw, parts = feed
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    landing(parts, 3, src)
    ss.stream_weekly_trend(spark, ss.deliveries_stream(spark, src), out, ckpt)
    landing(parts, 4, src)
    ss.stream_weekly_trend(spark, ss.deliveries_stream(spark, src), out, ckpt)
    cols = ["week_label", "week_start", "sales"]
    want = kpis.weekly_trend(ledger.select_sellers(ledger.clean_sales(raw)))
    assert_same_rows(rows_of_spark(spark.read.parquet(out), cols), rows_of_spark(want, cols),
                     "stream_weekly_trend")


def test_weekly_kpis_stream_is_close_to_exact(spark, feed, scratch):
    raw, parts = feed
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    landing(parts, 4, src)
    ss.stream_weekly_kpis_approx(spark, ss.deliveries_stream(spark, src, files_per_trigger=2),
                                 out, ckpt)
    got = {r["week_start"]: r for r in spark.read.parquet(out).collect()}
    exact = kpis.weekly_kpis(ledger.select_sellers(ledger.clean_sales(raw))).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["week_start"]]
        assert (g["sales"], g["movements"]) == (r["sales"], r["movements"])
        allowed = 1 if r["customers"] < 20 else 0.05 * r["customers"]
        assert abs(g["customers_approx"] - r["customers"]) <= allowed


def test_report_refresh_equals_batch_report(spark, feed, scratch, monkeypatch):
    monkeypatch.setattr(ss.BatchSums.__init__, "__defaults__", (3,))  # merge sums within the few batches here
    raw, parts = feed
    src, store, ckpt = (os.path.join(scratch, n) for n in ("src", "store", "ckpt"))
    landing(parts, 1, src)
    ss.report_snapshot_refresh(spark, ss.deliveries_stream(spark, src), store, ckpt)
    landing(parts, 4, src)
    ss.report_snapshot_refresh(spark, ss.deliveries_stream(spark, src, files_per_trigger=1),
                               store, ckpt)
    lg = ledger.clean_sales(raw)
    real, newest = ledger.select_sellers(lg), weeks.choose_week(weeks.week_catalog(lg))
    for name, want in {
        "kpi_week_over_week": kpis.kpi_week_over_week(lg),
        "load_diagnostics": ledger.load_diagnostics(spark, raw),
        "product_comparison": comparisons.product_comparison(real, newest),
        "customer_comparison": comparisons.customer_comparison(real, newest),
    }.items():
        got = Snapshots(spark, os.path.join(store, "report")).read(name)
        assert_same_rows(rows_of_spark(got, want.columns), rows_of_spark(want, want.columns), name)


def test_sums_of_replayed_and_merged_batches_count_once(spark, scratch):
    def rows(k: int):
        return spark.createDataFrame([("a", k), ("b", 1)], "key string, n long")

    def merge(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    sums = BatchSums(spark, scratch, merge_every=2)
    for k in (0, 1, 1, 2, 3, 3, 4):  # batches 1 and 3 are replayed after their merge
        found = sums.add(k, {"t": (merge(rows(k)), merge)})["t"]
        assert {r["key"]: r["n"] for r in merge(found).collect()} == {"a": sum(range(k + 1)), "b": k + 1}
    assert found.count() == 4  # one merged folder and one batch


def test_worklist_stream_equals_one_collection_run(spark, scratch):
    tables = data_dir("sf0.01")
    files = read_table(spark, tables, "worklist_files").orderBy("file_name").collect()
    src = os.path.join(scratch, "worklists")
    for i, r in enumerate(files):
        spark.createDataFrame([(r["file_name"], r["content"])], sinv.WORKLIST_SCHEMA).coalesce(
            1).write.parquet(os.path.join(scratch, f"w{i}"))
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    reg = register.register_rows(read_table(spark, tables, "register_pages"))
    docs = read_table(spark, tables, "invoice_documents")
    existing = read_table(spark, tables, "existing_files")
    for upto in (1, len(files)):
        landing([os.path.join(scratch, f"w{i}") for i in range(len(files))], upto, src)
        sinv.stream_worklist_outcomes(spark, sinv.worklist_stream(spark, src, files_per_trigger=1),
                                      reg, docs, existing, store, ckpt)
    got = sinv.read_outcomes(spark, store)
    want = inv_plans.invoice_collection_run(spark, tables, run_dir=os.path.join(scratch, "batch"))
    assert_same_rows(rows_of_spark(got, want.columns), rows_of_spark(want, want.columns),
                     "stream_worklist_outcomes")

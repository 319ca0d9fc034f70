"""The week-partitioned ledger store: incremental runs and an interrupted run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from quintal.operators import ledger
from quintal.plans import ledger_store
from quintal.runtime import read_table


def stored(spark, store):
    return spark.read.parquet(os.path.join(store, "ledger")).select(*ledger.LEDGER_COLUMNS)


def same_multiset(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_incremental_runs_equal_one_clean(spark, scratch):
    raw = read_table(spark, data_dir("odd"), "deliveries")
    cut = raw.select(F.percentile_approx("exported_at", 0.6)).first()[0]
    store = os.path.join(scratch, "store")
    ledger_store.update_ledger_store(spark, raw.filter(F.col("exported_at") <= F.lit(cut)), store)
    first = stored(spark, store).count()
    weeks = ledger_store.update_ledger_store(spark, raw, store)
    want = ledger.clean_sales(raw)
    assert stored(spark, store).count() > first
    assert same_multiset(stored(spark, store), want.select(*ledger.LEDGER_COLUMNS))
    totals = {r["week_start"]: (r["rows"], r["sales"]) for r in weeks.collect()}
    expected = {r["week_start"]: (r["rows"], r["sales"]) for r in want.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("sales")).collect()}
    assert totals == expected
    # A run without new rows changes nothing.
    ledger_store.update_ledger_store(spark, raw, store)
    assert same_multiset(stored(spark, store), want.select(*ledger.LEDGER_COLUMNS))


def test_interrupted_run_is_finished_by_the_next(spark, scratch, monkeypatch):
    raw = read_table(spark, data_dir("sf0.001"), "deliveries")
    cut = raw.select(F.percentile_approx("exported_at", 0.5)).first()[0]
    store = os.path.join(scratch, "store")
    ledger_store.update_ledger_store(spark, raw.filter(F.col("exported_at") <= F.lit(cut)), store)

    real = ledger_store._replace_weeks

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(ledger_store, "_replace_weeks", stop)
    with pytest.raises(RuntimeError):
        ledger_store.update_ledger_store(spark, raw, store)
    monkeypatch.setattr(ledger_store, "_replace_weeks", real)
    ledger_store.update_ledger_store(spark, raw, store)
    assert same_multiset(stored(spark, store),
                         ledger.clean_sales(raw).select(*ledger.LEDGER_COLUMNS))

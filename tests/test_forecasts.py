"""Demand forecasts: better than repeating last week, and blind to later rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from quintal.operators import forecasts, ledger, weeks
from quintal.plans import sales

ROWS = "week_start date, seller string, product_base string, amount long"


def monday(k: int) -> dt.date:
    return dt.date(2025, 1, 6) + dt.timedelta(days=7 * k)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecasts_beat_repeating_the_previous_week(spark, folder):
    lg = sales.sales_ledger(spark, data_dir(folder))
    found = {(r["week_start"], r["product"]): r for r in sales.product_demand_forecast(spark, data_dir(folder)).collect()}
    before = {r["week_start"]: r["prev_week_start"] for r in weeks.previous_observed_week(weeks.week_catalog(lg)).collect()}
    sold = {(r["week_start"], r["product_base"]): float(r["s"]) for r in ledger.select_sellers(lg).groupBy(
        "week_start", "product_base").agg(F.sum("amount").alias("s")).collect()}
    tested = {k: r for k, r in found.items() if k[0] in before}
    assert {k[0] for k in tested} == set(sorted(w for w, p in before.items() if p)[-26:])
    assert all(float(r["sales"]) == sold.get(k, 0.0) for k, r in tested.items())
    own = sum(abs(r["forecast"] - float(r["sales"])) for r in tested.values())
    naive = sum(abs(sold.get((before[w], p), 0.0) - float(r["sales"])) for (w, p), r in tested.items())
    assert own <= 0.9 * naive
    coming = [r for k, r in found.items() if k[0] not in before]
    assert {r["week_start"] for r in coming} == {max(before) + dt.timedelta(days=7)}
    assert all(r["sales"] is None and r["forecast"] is not None for r in coming)


def test_forecasts_by_hand_and_without_later_rows(spark):
    rows = [(monday(k), "Ana", "PAPA", 10 * (k % 2)) for k in range(6)] + [(monday(k), "Ana", "AJO", 2 ** k) for k in (1, 2, 3, 4, 5)]
    rows += [(monday(7), "", "PAPA", 99), (monday(3), "Ana", "", 5)]
    found = {(r["week_start"], r["product"]): (r["sales"], r["forecast"]) for r in forecasts.product_demand_forecast(
        spark.createDataFrame(rows, ROWS)).collect()}
    assert found[monday(2), "AJO"] == (4, 2.0) and found[monday(5), "AJO"] == (32, 16.0)
    assert found[monday(7), "AJO"] == (0, 32.0) and found[monday(8), "AJO"][0] is None
    assert (monday(0), "PAPA") not in found and (monday(1), "AJO") not in found and (monday(6), "PAPA") not in found
    early = {(r["week_start"], r["product"]): r["forecast"] for r in forecasts.product_demand_forecast(
        spark.createDataFrame([r for r in rows if r[0] < monday(4)], ROWS)).collect()}
    assert early.items() <= {k: v[1] for k, v in found.items()}.items()
    assert forecasts.product_demand_forecast(spark.createDataFrame([], ROWS)).count() == 0

"""The weekly report over a small hand-made sheet whose results were worked out by hand.

The sheet covers a missing calendar week, an ISO year boundary, a week with no
real seller, spelling and accent variants, a missing customer, a blank report
product, an unreadable amount, a return and an impossible date.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from quintal.operators import comparisons, rankings, weeks
from quintal.plans import archive, ledger_store, report, sales
from quintal.sources.snapshots import Snapshots

# Made-up sheet rows: (date, customer, product, amount, seller, report product).
SHEET = [
    ("16/12/2024", "Bar-Centro", "TOMATE x kg", "1000", "Ana", "TOMATE"),
    ("17/12/2024", "Hotel Río", "PAPA x kg", "2000", "Bea", "PAPA"),
    ("30/12/2024", "bar  centro", "TOMATE x kg", "3000", "Ana", "TOMATE"),
    ("31/12/2024", "Hotel Río", "PAPA x kg", "4000", "Bea", "PAPA"),
    ("5/1/2025", "Kiosco Sur", "ACELGA", "1000", "Bea", "ACELGA"),
    ("06/01/2025", "BAR CENTRO", "TOMATE x kg", "5000", "Ana", "TOMATE"),
    ("07/01/2025", "Hotel Rio", "PAPA x kg", "1500.5", " Ana ", "PAPA"),
    ("07/01/2025", "Hotel Río", "RUCULA", "abc", "Bea", "RUCULA"),
    ("08/01/2025", None, "AJO (COD: 0,45)", "700", "Bea", "AJO (COD: 0,45)"),
    ("09/01/2025", "Hotel Río", "FLETE", "300", "Bea", ""),
    ("10/01/2025", "Bar - Centro", "TOMATE x kg", "-500", "Bea", "TOMATE"),
    ("11/01/2025", "Kiosco Sur", "PAPA x kg", "9000", "Sin Dato", "PAPA"),
    ("13/01/2025", "Kiosco Sur", "PAPA x kg", "8000", "", "PAPA"),
    ("20/01/2025", "Kiosco Sur", "PAPA x kg", "2500", "Ana", "PAPA"),
    ("31/02/2025", "Kiosco Sur", "PAPA x kg", "100", "Ana", "PAPA"),
]
PRIORITY = [(1, "BATATA"), (2, "PAPA"), (3, "TOMATE"), (4, "papa"), (5, "PAPA")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sheet"))
    stamp = dt.datetime(2025, 2, 1)
    rows = [(*r, None, stamp) for r in SHEET]
    spark.createDataFrame(rows, "delivery_date string, customer string, product string, "
                          "amount string, seller string, product_override string, "
                          "note string, exported_at timestamp_ntz").write.parquet(
        os.path.join(folder, "deliveries.parquet"))
    spark.createDataFrame(PRIORITY, "position int, product string").write.parquet(
        os.path.join(folder, "priority_products.parquet"))
    return folder


def as_dicts(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_kpis_week_over_week(spark, tables):
    got = as_dicts(sales.kpi_week_over_week(spark, tables), "week_label")
    expected = {
        "2024-S51": (None, "3000", 2, 2, 1500.0, 0.0, 0.0, 0.0, 0.0),
        "2025-S01": ("2024-S51", "8000", 3, 3, 2666.67, 166.67, 50.0, 50.0, 77.78),
        "2025-S02": ("2025-S01", "7000.5", 4, 6, 1750.13, -12.49, 33.33, 100.0, -34.37),
        "2025-S03": ("2025-S02", "0", 0, 0, 0.0, -100.0, -100.0, -100.0, -100.0),
        "2025-S04": ("2025-S03", "2500", 1, 1, 2500.0, 0.0, 0.0, 0.0, 0.0),
    }
    assert set(got) == set(expected)
    for label, (prev, s, c, m, t, sp, cp, mp, tp) in expected.items():
        r = got[label]
        assert (r["previous_week"], r["sales"], r["customers"], r["movements"]) == (
            prev, Decimal(s), c, m)
        got_ratios = [r[k] for k in ("avg_ticket", "sales_pct", "customers_pct",
                                     "movements_pct", "avg_ticket_pct")]
        assert got_ratios == pytest.approx([t, sp, cp, mp, tp], abs=0.0051)


def test_trend_skips_week_without_real_sellers(spark, tables):
    trend = sales.weekly_trend(spark, tables).orderBy("position").collect()
    assert [(r["week_label"], r["sales"]) for r in trend] == [
        ("2024-S51", Decimal("3000")), ("2025-S01", Decimal("8000")),
        ("2025-S02", Decimal("7000.5")), ("2025-S04", Decimal("2500"))]


def test_product_comparison(spark, tables):
    got = as_dicts(sales.product_comparison(spark, tables, week="2025-S02"), "product")
    expected = {
        "TOMATE": ("4500", "3000", "1500", 50.0),
        "PAPA": ("1500.5", "4000", "-2499.5", -62.49),
        "AJO (COD: 0,45)": ("700", "0", "700", 0.0),
        "ACELGA": ("0", "1000", "-1000", -100.0),
        "RUCULA": ("0", "0", "0", 0.0),
    }
    assert set(got) == set(expected)
    for p, (s, ps, d, pct) in expected.items():
        r = got[p]
        assert (r["sales"], r["prev_sales"], r["delta"]) == (Decimal(s), Decimal(ps), Decimal(d))
        assert round(r["pct"], 2) == pct
    movers = sales.product_movers(spark, tables, week="2025-S02").orderBy("position").collect()
    assert [r["product"] for r in movers] == ["PAPA", "ACELGA", "RUCULA", "AJO (COD: 0,45)",
                                               "TOMATE"]


def test_customer_comparison(spark, tables):
    got = as_dicts(sales.customer_comparison(spark, tables, week="2025-S02"), "customer_key")
    expected = {
        "BAR CENTRO": ("Bar-Centro", "4500", "3000", "1500"),
        "HOTEL RIO": ("Hotel Rio", "1500.5", "0", "1500.5"),
        "": ("", "700", "0", "700"),
        "HOTEL RÍO": ("Hotel Río", "300", "4000", "-3700"),
        "KIOSCO SUR": ("Kiosco Sur", "0", "1000", "-1000"),
    }
    assert {k: (v["customer"], v["sales"], v["prev_sales"], v["delta"]) for k, v in got.items()} \
        == {k: (n, Decimal(a), Decimal(b), Decimal(c)) for k, (n, a, b, c) in expected.items()}
    recent = as_dicts(sales.customer_recent_name_comparison(spark, tables, week="2025-S02"),
                      "customer_key")
    assert recent["BAR CENTRO"]["customer"] == "BAR CENTRO"
    decliners = sales.customer_decliners(spark, tables, week="2025-S02").orderBy("rank").collect()
    assert [r["customer_key"] for r in decliners] == ["HOTEL RÍO", "KIOSCO SUR"]


def test_seller_scorecard(spark, tables):
    got = as_dicts(sales.seller_scorecard(spark, tables, week="2025-S02"), "seller")
    assert {k: (v["sales"], v["customers"], v["movements"], v["position"])
            for k, v in got.items()} == {
        "Ana": (Decimal("6500.5"), 2, 2, 1), "Bea": (Decimal("500"), 3, 4, 2)}


def test_priority_pivot(spark, tables):
    got = sales.priority_pivot(spark, tables, products=["BATATA", "PAPA", "TOMATE"]).collect()
    assert sorted((r["week_label"], r["product"], r["sales"]) for r in got) == [
        ("2024-S51", "PAPA", Decimal("2000")), ("2024-S51", "TOMATE", Decimal("1000")),
        ("2025-S01", "PAPA", Decimal("4000")), ("2025-S01", "TOMATE", Decimal("3000")),
        ("2025-S02", "PAPA", Decimal("1500.5")), ("2025-S02", "TOMATE", Decimal("4500")),
        ("2025-S04", "PAPA", Decimal("2500")), ("2025-S04", "TOMATE", Decimal("0")),
    ]
    assert sales.priority_pivot(spark, tables, products=[]).count() == 0
    defaults = sales.default_priority_products(spark, tables).orderBy("rank").collect()
    assert [(r["product"], r["position"], r["rank"]) for r in defaults] == [
        ("PAPA", 2, 1), ("TOMATE", 3, 2)]


def test_seller_filter_variants(spark, tables):
    assert sales.select_sellers(spark, tables, sellers=[]).count() == 0
    assert sales.select_sellers(spark, tables, sellers=["ana"]).count() == 0
    kpis = sales.kpi_week_over_week(spark, tables, sellers=[]).collect()
    assert len(kpis) == 5 and all(r["sales"] == 0 and r["customers"] == 0 for r in kpis)


def test_weekly_report_publishes_tables(spark, tables, scratch):
    out = os.path.join(scratch, "report")
    row = report.weekly_sales_report(spark, tables, week="2025-S02", out_dir=out).collect()
    assert [(r["week_label"], r["sales"]) for r in row] == [("2025-S02", Decimal("7000.5"))]
    published = Snapshots(spark, out)
    assert published.latest() is None and published.read("top_products", "2025-S01") is None
    tables_of_week = os.listdir(published.path(published.latest("2025-S02"), ""))
    assert "customer_decliners" in tables_of_week and "priority_pivot" in tables_of_week
    assert report.weekly_sales_report(spark, tables, week="1999-S01",
                                      out_dir=os.path.join(scratch, "none")).count() == 0


def test_published_tables_equal_their_jobs(spark, tables, scratch):
    store, out = os.path.join(scratch, "store"), os.path.join(scratch, "from_store")
    ledger_store.ledger_week_partitions(spark, tables, store)
    report.weekly_sales_report(spark, tables, week="2025-S02", out_dir=out, store=store)
    whole = {"load_diagnostics", "kpi_week_over_week", "weekly_trend", "priority_pivot"}
    published = Snapshots(spark, out)
    names = os.listdir(published.path(published.latest("2025-S02"), ""))
    assert len(names) == 13
    for name in names:
        want = getattr(sales, name)(spark, tables, **({} if name in whole else {"week": "2025-S02"}))
        got = published.read(name, "2025-S02")
        assert_same_rows(rows_of_spark(got, want.columns), rows_of_spark(want, want.columns), name)


def test_a_stopped_run_leaves_the_last_report_in_place(spark, tables, scratch, monkeypatch):
    published = Snapshots(spark, scratch)
    report.weekly_sales_report(spark, tables, week="2025-S02", out_dir=scratch)
    before = published.latest("2025-S02")

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(rankings, "seller_rankings", stop)
    with pytest.raises(RuntimeError):
        report.weekly_sales_report(spark, tables, week="2025-S02", sellers=["Ana"], out_dir=scratch)
    assert published.latest("2025-S02") == before
    assert published.read("seller_scorecard", "2025-S02").count() == 2
    monkeypatch.undo()
    report.weekly_sales_report(spark, tables, week="2025-S02", sellers=["Ana"], out_dir=scratch)
    assert published.read("seller_scorecard", "2025-S02").count() == 1


def test_archive_holds_the_report_of_every_week(spark, tables, scratch):
    store, out = os.path.join(scratch, "store"), os.path.join(scratch, "archive")
    for _ in range(2):  # a repeated run doubles nothing
        listed = archive.weekly_report_archive(spark, tables, store=store, out_dir=out).collect()
    weeks_listed = sorted({r["week_label"] for r in listed})
    assert weeks_listed == sorted(r["week_label"] for r in sales.week_catalog(spark, tables).collect())
    assert len(listed) == 10 * len(weeks_listed)
    for r in listed:
        name, week = r["table_name"], r["week_label"]
        if name == "kpi_week_over_week":
            want = sales.kpi_week_over_week(spark, tables).where(F.col("week_label") == week)
        elif week in ("2025-S02", "2025-S03"):  # a busy week, and one without real sellers
            want = getattr(sales, name)(spark, tables, week=week)
        else:
            continue
        got = archive.open_week(spark, out, name, week)
        rows = rows_of_spark(want, want.columns)
        assert_same_rows(rows_of_spark(got, want.columns), rows, name)
        assert r["rows"] == len(rows)
        assert r["sales"] == (None if name == "seller_rankings" else sum(x["sales"] for x in want.collect()))
    nothing = archive.publish_archive(spark, ledger_store.stored_ledger(spark, store).limit(0), os.path.join(scratch, "none"))
    assert nothing.count() == 0


def test_archive_lists_weeks_without_reading_the_ledger_again(spark, tables, scratch):
    ledger = sales.clean_sales(spark, tables)
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    rows = spark.createDataFrame(ledger.rdd.map(counted), ledger.schema)
    assert archive.publish_archive(spark, rows, scratch).count() > 0
    assert reads.value == 4 * ledger.count()  # KPIs, products, customers and sellers


def test_one_week_reads_only_its_partitions(spark, tables, scratch):
    store = os.path.join(scratch, "store")
    ledger_store.ledger_week_partitions(spark, tables, store)
    stored = ledger_store.stored_ledger(spark, store)
    chosen = weeks.choose_week(weeks.week_catalog(stored), "2025-S02")
    files = comparisons.product_comparison(stored, chosen)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [week_start" in files


def test_customer_churn_by_week(spark, tables):
    got = {r["week_label"]: (r["new_customers"], r["returning_customers"], r["lost_customers"],
                             r["new_sales"], r["returning_sales"], r["lost_prev_sales"])
           for r in sales.customer_churn_by_week(spark, tables).collect()}
    d = Decimal
    assert got == {
        "2024-S51": (2, 0, 0, d("3000"), d("0"), d("0")),
        "2025-S01": (1, 2, 0, d("1000"), d("7000"), d("0")),
        "2025-S02": (2, 2, 1, d("2200.5"), d("4800"), d("1000")),
        "2025-S03": (0, 0, 4, d("0"), d("0"), d("7000.5")),
        "2025-S04": (1, 0, 0, d("2500"), d("0"), d("0")),
    }


def test_seller_week_over_week(spark, tables):
    got = {(r["week_label"], r["seller"]): (r["sales"], r["prev_sales"], r["customers"],
                                            round(r["sales_pct"], 2))
           for r in sales.seller_week_over_week(spark, tables).collect()}
    d = Decimal
    assert got == {
        ("2024-S51", "Ana"): (d("1000"), d("0"), 1, 0.0),
        ("2024-S51", "Bea"): (d("2000"), d("0"), 1, 0.0),
        ("2025-S01", "Ana"): (d("3000"), d("1000"), 1, 200.0),
        ("2025-S01", "Bea"): (d("5000"), d("2000"), 2, 150.0),
        ("2025-S02", "Ana"): (d("6500.5"), d("3000"), 2, 116.68),
        ("2025-S02", "Bea"): (d("500"), d("5000"), 3, -90.0),
        ("2025-S03", "Ana"): (d("0"), d("6500.5"), 0, -100.0),
        ("2025-S03", "Bea"): (d("0"), d("500"), 0, -100.0),
        ("2025-S04", "Ana"): (d("2500"), d("0"), 1, 0.0),
    }

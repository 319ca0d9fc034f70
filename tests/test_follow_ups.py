"""Audits and follow-up lists, on small made-up sheets, register rows and file names."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

from quintal.operators import comparisons, invoices, kpis, ledger
from quintal.operators import weeks as wk
from quintal.sources import worklists

SHEET = [
    ("01/01/2024", "Bar Luna", "Tomate", "100", "Ana", datetime(2024, 1, 2)),
    ("08/01/2024", "Bar Lunas", " Tomate ", "150", "Ana", datetime(2024, 1, 9)),
    ("09/01/2024", "Hotel Río", None, "50", "Ana", datetime(2024, 1, 15)),
    ("09/01/2024", "Hotel Rio", "tomate", "7", "Eva", datetime(2024, 1, 14, 23)),
    ("09/01/2024", "bar  luna", "tomate", "0", "sin dato", datetime(2024, 1, 10)),
]


def sales_ledger(spark):
    rows = [(d, c, p, a, s, "", None, e) for d, c, p, a, s, e in SHEET]
    return ledger.clean_sales(spark.createDataFrame(
        rows, "delivery_date string, customer string, product string, amount string, seller string, "
              "product_override string, note string, exported_at timestamp_ntz"))


def test_products_as_typed_cover_every_sale(spark):
    lg = sales_ledger(spark)
    chosen = wk.choose_week(wk.week_catalog(lg), None)
    rows = comparisons.raw_product_comparison(ledger.select_sellers(lg), chosen).collect()
    assert {tuple(r) for r in rows} == {
        ("Tomate", Decimal(150), Decimal(100), Decimal(50), 50.0),
        ("", Decimal(50), Decimal(0), Decimal(50), 0.0), ("tomate", Decimal(7), Decimal(0), Decimal(7), 0.0)}


def test_late_share_counts_from_the_end_of_the_week(spark):
    rows = kpis.late_export_share_by_seller(ledger.select_sellers(sales_ledger(spark))).drop("week_label").collect()
    assert {tuple(r) for r in rows} == {
        (date(2024, 1, 1), "Ana", 1, 0, 0.0, Decimal(100), Decimal(0), 0.0),
        (date(2024, 1, 8), "Ana", 2, 1, 0.5, Decimal(200), Decimal(50), 0.25),
        (date(2024, 1, 8), "Eva", 1, 0, 0.0, Decimal(7), Decimal(0), 0.0)}


def test_customers_one_edit_apart(spark):
    rows = ledger.customer_duplicate_candidates(sales_ledger(spark)).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("BAR LUNA", "BAR LUNAS", 1, 2, 1), ("HOTEL RIO", "HOTEL RÍO", 0, 1, 1)]


def test_links_to_other_invoices(spark):
    urls = [("5415", "https://h/5414.pdf?v=1"), ("5415", "https://h/2025/5415.pdf"), ("5415", "https://h:8080/factura.pdf"),
            ("5415", "https://h/x54140.pdf"), ("N5", "https://h/12.pdf"), ("5415", None), (None, "https://h/1.pdf")]
    register = spark.createDataFrame([(1, k, n, u) for k, (n, u) in enumerate(urls)],
                                     "page_id long, row_pos int, invoice_no string, url string")
    assert [tuple(r) for r in invoices.invoice_link_mismatches(register).collect()] == [
        (1, 0, "5415", "5414", "https://h/5414.pdf?v=1")]


def test_missing_invoices_make_the_next_worklist(spark, scratch):
    numbers = ["107", "101", "2", "102", None, "", "107", "103", "104", "105"]
    register = spark.createDataFrame([(k // 3, k % 3, n, None) for k, n in enumerate(numbers)],
                                     "page_id long, row_pos int, invoice_no string, url string")
    existing = spark.createDataFrame([(n,) for n in (
        "UNO_101_2.pdf", "resumen_107.xlsx", "Factura_103_102.pdf", "_104.pdf", "A_B_105.pdf")], "file_name string")
    missing = invoices.missing_invoices(register, existing)
    assert [tuple(r)[:4] for r in missing.orderBy("seq").collect()] == [
        (0, "107", 0, 0), (1, "102", 1, 0), (2, "104", 2, 2)]
    folder = os.path.join(scratch, "worklist")
    worklists.write_worklist(missing, folder)
    back = worklists.scan_worklist(worklists.read_worklist_files(spark, folder)).orderBy("file_name", "seq")
    assert [r["invoice_no"] for r in back.collect()] == ["107", "102", "104"]

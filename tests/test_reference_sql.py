"""Every sales-report job equals its reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from datasets import data_dir
from quintal.plans import reference_sql as R
from quintal.plans import archive, invoices, sales

CASES = {
    "clean_sales": (sales.clean_sales, R.CLEAN_SALES),
    "ledger_preview": (sales.ledger_preview, R.LEDGER_PREVIEW),
    "select_sellers": (sales.select_sellers, R.SELECT_SELLERS),
    "week_catalog": (sales.week_catalog, R.WEEK_CATALOG),
    "previous_observed_week": (sales.previous_observed_week, R.PREVIOUS_OBSERVED_WEEK),
    "resolve_week": (sales.resolve_week, R.RESOLVE_WEEK),
    "week_slice": (sales.week_slice, R.WEEK_SLICE),
    "previous_week_slice": (sales.previous_week_slice, R.PREVIOUS_WEEK_SLICE),
    "week_kpis": (sales.week_kpis, R.WEEK_KPIS),
    "kpi_week_over_week": (sales.kpi_week_over_week, R.KPI_WEEK_OVER_WEEK),
    "weekly_trend": (sales.weekly_trend, R.WEEKLY_TREND),
    "week_gaps": (sales.week_gaps, R.WEEK_GAPS),
    "week_labels": (sales.week_labels, R.WEEK_LABELS),
    "seller_domain": (sales.seller_domain, R.SELLER_DOMAIN),
    "product_domain": (sales.product_domain, R.PRODUCT_DOMAIN),
    "late_row_restatements": (sales.late_row_restatements, R.LATE_ROW_RESTATEMENTS),
    "product_mapping": (sales.product_mapping, R.PRODUCT_MAPPING),
    "customer_spelling_variants": (sales.customer_spelling_variants, R.CUSTOMER_SPELLING_VARIANTS),
    "repeated_ledger_rows": (sales.repeated_ledger_rows, R.REPEATED_LEDGER_ROWS),
    "parse_delivery_dates": (sales.parse_delivery_dates, R.PARSE_DELIVERY_DATES),
    "parse_amounts": (sales.parse_amounts, R.PARSE_AMOUNTS),
    "customer_keys": (sales.customer_keys, R.CUSTOMER_KEYS),
    "cleaning_audit": (sales.cleaning_audit, R.CLEANING_AUDIT),
    "load_diagnostics": (sales.load_diagnostics, R.LOAD_DIAGNOSTICS),
    "product_totals": (sales.product_totals, R.PRODUCT_TOTALS),
    "product_comparison": (sales.product_comparison, R.PRODUCT_COMPARISON),
    "top_products": (sales.top_products, R.TOP_PRODUCTS),
    "product_extremes": (sales.product_extremes, R.PRODUCT_EXTREMES),
    "product_movers": (sales.product_movers, R.PRODUCT_MOVERS),
    "product_table": (sales.product_table, R.PRODUCT_TABLE),
    "weekly_report_archive": (archive.weekly_report_archive, R.WEEKLY_REPORT_ARCHIVE),
    "product_comparison_all_weeks": (sales.product_comparison_all_weeks,
                                     R.PRODUCT_COMPARISON_ALL_WEEKS),
    "top_products_all_weeks": (sales.top_products_all_weeks, R.TOP_PRODUCTS_ALL_WEEKS),
    "default_priority_products": (sales.default_priority_products, R.DEFAULT_PRIORITY_PRODUCTS),
    "priority_pivot": (sales.priority_pivot, R.PRIORITY_PIVOT),
    "customer_totals": (sales.customer_totals, R.CUSTOMER_TOTALS),
    "customer_first_name": (sales.customer_first_name, R.CUSTOMER_FIRST_NAME),
    "customer_comparison": (sales.customer_comparison, R.CUSTOMER_COMPARISON),
    "customer_recent_name_comparison": (sales.customer_recent_name_comparison,
                                        R.CUSTOMER_RECENT_NAME_COMPARISON),
    "customer_spelling_totals": (sales.customer_spelling_totals, R.CUSTOMER_SPELLING_TOTALS),
    "top_customers": (sales.top_customers, R.TOP_CUSTOMERS),
    "customer_gainers": (sales.customer_gainers, R.CUSTOMER_GAINERS),
    "customer_decliners": (sales.customer_decliners, R.CUSTOMER_DECLINERS),
    "customer_table": (sales.customer_table, R.CUSTOMER_TABLE),
    "customer_comparison_all_weeks": (sales.customer_comparison_all_weeks,
                                      R.CUSTOMER_COMPARISON_ALL_WEEKS),
    "top_customers_all_weeks": (sales.top_customers_all_weeks, R.TOP_CUSTOMERS_ALL_WEEKS),
    "customer_movers_all_weeks": (sales.customer_movers_all_weeks, R.CUSTOMER_MOVERS_ALL_WEEKS),
    "seller_scorecard": (sales.seller_scorecard, R.SELLER_SCORECARD),
    "seller_scorecard_all_weeks": (sales.seller_scorecard_all_weeks, R.SELLER_SCORECARD_ALL_WEEKS),
    "seller_rankings": (sales.seller_rankings, R.SELLER_RANKINGS),
    "scan_worklist": (invoices.scan_worklist, R.SCAN_WORKLIST),
    "register_rows": (invoices.register_rows, R.REGISTER_ROWS),
    "url_file_names": (invoices.url_file_names, R.URL_FILE_NAMES),
    "invoice_lookup": (invoices.invoice_lookup, R.INVOICE_LOOKUP),
    "invoice_lookup_contains": (invoices.invoice_lookup_contains, R.INVOICE_LOOKUP_CONTAINS),
    "attach_document": (invoices.attach_document, R.ATTACH_DOCUMENT),
    "document_checks": (invoices.document_checks, R.DOCUMENT_CHECKS),
    "run_summary": (invoices.run_summary, R.RUN_SUMMARY),
    "failure_reasons": (invoices.failure_reasons, R.FAILURE_REASONS),
    "scan_documents": (invoices.scan_documents, R.SCAN_DOCUMENTS),
    "first_page_text": (invoices.first_page_text, R.FIRST_PAGE_TEXT),
    "extract_customer": (invoices.extract_customer, R.EXTRACT_CUSTOMER),
}

_CONNECTIONS: dict[str, object] = {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    con = _CONNECTIONS.setdefault(tables, duck(tables))
    job, sql = CASES[name]
    df = job(spark, tables)
    columns = df.columns
    assert_same_rows(rows_of_spark(df, columns), rows_of_duck(con, sql, columns), name)

"""The whole weekly sales report: clean, select, compute and publish every table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.operators import comparisons as cmp
from quintal.operators import kpis, ledger, priority, rankings
from quintal.operators import weeks as wk
from quintal.plans.ledger_store import stored_ledger, write_ledger
from quintal.runtime import new_run_dir, read_table
from quintal.sources.snapshots import Snapshots

KPI_SCHEMA = (
    "week_label string, week_start date, previous_week string, sales decimal(30,4), "
    "customers bigint, movements bigint, avg_ticket double, sales_pct double, "
    "customers_pct double, movements_pct double, avg_ticket_pct double"
)


def build_report(spark: SparkSession, lg: DataFrame, diagnostics: DataFrame,
                 priority_products: DataFrame | None, out_dir: str, week: str | None = None,
                 sellers: list[str] | None = None, products: list[str] | None = None,
                 by_week: bool = True, product_rows: DataFrame | None = None) -> DataFrame:
    """Publish every report table for one week and return that week's headline KPIs.

    ``lg`` is a stored ledger, so the tables of one week read only the parts
    they need, or its :func:`~quintal.operators.summaries.customer_sums` with the
    product sums as ``product_rows``. Tables that others derive from are computed
    once and read back. All tables become visible together, as a version of
    :class:`~quintal.sources.snapshots.Snapshots`: that of the week, or without
    ``by_week`` of the whole folder. An empty ledger or an unknown week publishes
    nothing and returns no rows.
    """
    product_rows = lg if product_rows is None else product_rows
    chosen = wk.choose_week(wk.week_catalog(lg), week)
    if chosen is None:
        return spark.createDataFrame([], KPI_SCHEMA)
    if products is None:
        products = [] if priority_products is None else [
            r["product"] for r in priority.default_priority_products(
                priority_products, ledger.product_domain(product_rows)).orderBy("rank").collect()]

    snapshots = Snapshots(spark, out_dir)
    version = snapshots.begin()

    def publish(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(snapshots.path(version, name))
        return spark.read.schema(table.schema).parquet(snapshots.path(version, name))

    filtered = ledger.select_sellers(lg, sellers)
    filtered_products = ledger.select_sellers(product_rows, sellers)
    publish("load_diagnostics", diagnostics)
    published = publish("kpi_week_over_week", kpis.kpi_week_over_week(lg, sellers))
    publish("weekly_trend", kpis.weekly_trend(filtered_products))
    products_cmp = publish("product_comparison", cmp.product_comparison(filtered_products, chosen))
    publish("top_products", rankings.top_products(products_cmp))
    publish("product_movers", rankings.product_movers(rankings.product_extremes(products_cmp)))
    customers_cmp = publish("customer_comparison", cmp.customer_comparison(filtered, chosen))
    publish("top_customers", rankings.top_customers(customers_cmp))
    publish("customer_gainers", rankings.customer_gainers(customers_cmp))
    publish("customer_decliners", rankings.customer_decliners(customers_cmp))
    scorecard = publish("seller_scorecard", cmp.seller_scorecard(
        wk.rows_of_week(filtered, chosen.week_start)))
    publish("seller_rankings", rankings.seller_rankings(scorecard))
    publish("priority_pivot", priority.priority_pivot(spark, filtered_products, products))
    snapshots.publish(version, chosen.week_label if by_week else "")
    return published.filter(F.col("week_label") == chosen.week_label).select(
        *[f.split()[0] for f in KPI_SCHEMA.split(", ")])


def weekly_sales_report(spark: SparkSession, tables_dir: str, week: str | None = None,
                        sellers: list[str] | None = None, products: list[str] | None = None,
                        out_dir: str | None = None, store: str | None = None) -> DataFrame:
    """Run the weekly report over the stored sheet and priority list.

    ``store`` is a store kept by :mod:`quintal.plans.ledger_store`; its ledger is
    used as it stands. Without one the sheet is cleaned and stored for this run.
    """
    deliveries = read_table(spark, tables_dir, "deliveries")
    if store is None:
        store = new_run_dir(spark, "weekly_sales_report_ledger")
        write_ledger(ledger.clean_sales(deliveries), os.path.join(store, "ledger"))
    return build_report(
        spark, stored_ledger(spark, store), ledger.load_diagnostics(spark, deliveries),
        read_table(spark, tables_dir, "priority_products"),
        out_dir or new_run_dir(spark, "weekly_sales_report"), week, sellers, products)

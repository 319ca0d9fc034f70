"""Named jobs of the weekly sales report.

Each job takes a session and a folder of parquet tables and returns a
DataFrame. Report parameters (week, sellers, products) are keyword arguments
with the report's defaults: the newest week, every real seller and the
configured priority products found in the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.operators import comparisons as cmp
from quintal.operators import forecasts, kpis, ledger, rankings
from quintal.operators import weeks as wk
from quintal.operators import priority
from quintal.runtime import read_table


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw sales sheet."""
    return read_table(spark, tables_dir, "deliveries")


def sales_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned ledger of the sales sheet."""
    return ledger.clean_sales(deliveries(spark, tables_dir))


def _filtered(spark, tables_dir, sellers):
    return ledger.select_sellers(sales_ledger(spark, tables_dir), sellers)


def _chosen(spark, tables_dir, week):
    return wk.choose_week(wk.week_catalog(sales_ledger(spark, tables_dir)), week)


def _empty_like(df: DataFrame) -> DataFrame:
    return df.filter(F.lit(False))


# Ledger and its audits -------------------------------------------------------

def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dated sheet row as a typed ledger row with ISO week fields."""
    return sales_ledger(spark, tables_dir)


def select_sellers(spark: SparkSession, tables_dir: str, sellers=None) -> DataFrame:
    """Ledger rows of real sellers, optionally only the chosen ones."""
    return _filtered(spark, tables_dir, sellers)


def seller_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted real sellers: the choices of the seller filter."""
    return ledger.seller_domain(sales_ledger(spark, tables_dir))


def product_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted report products of the whole ledger."""
    return ledger.product_domain(sales_ledger(spark, tables_dir))


def load_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and every distinct seller value of dated rows."""
    return ledger.load_diagnostics(spark, deliveries(spark, tables_dir))


def ledger_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First n ledger rows in date order."""
    return ledger.ledger_preview(sales_ledger(spark, tables_dir), n)


def repeated_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sheet rows that occur more than once, with their number of copies."""
    return ledger.repeated_rows(deliveries(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows affected by each cleaning rule."""
    return ledger.cleaning_audit(spark, deliveries(spark, tables_dir))


def parse_delivery_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct raw date text is read."""
    return ledger.parse_delivery_dates(deliveries(spark, tables_dir))


def parse_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct raw amount text is read."""
    return ledger.parse_amounts(deliveries(spark, tables_dir))


def customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw customer spelling with its cleaned name and key."""
    return ledger.customer_keys(deliveries(spark, tables_dir))


def customer_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys written in more than one way."""
    return ledger.customer_spelling_variants(sales_ledger(spark, tables_dir))


def customer_duplicate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of customers that are probably one, written with other accents or a typing slip."""
    return ledger.customer_duplicate_candidates(sales_ledger(spark, tables_dir))


def product_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw products feed each report product."""
    return ledger.product_mapping(sales_ledger(spark, tables_dir))


# Weeks ----------------------------------------------------------------------

def week_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO weeks present in the ledger, newest first."""
    return wk.week_catalog(sales_ledger(spark, tables_dir))


def previous_observed_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's next-older week with data."""
    return wk.previous_observed_week(wk.week_catalog(sales_ledger(spark, tables_dir))).select(
        "week_label", "week_start", "prev_week_label", "prev_week_start")


def resolve_week(spark: SparkSession, tables_dir: str, week: str | None = None) -> DataFrame:
    """The requested (default newest) week and its comparison base."""
    return wk.resolve_week(wk.week_catalog(sales_ledger(spark, tables_dir)), week)


def week_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty calendar weeks inside the ledger's span."""
    return wk.week_gaps(wk.week_catalog(sales_ledger(spark, tables_dir)))


def week_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO week fields of every delivery date."""
    return wk.week_labels(sales_ledger(spark, tables_dir))


def week_slice(spark: SparkSession, tables_dir: str, week=None, sellers=None) -> DataFrame:
    """Filtered rows of the chosen week."""
    filtered = _filtered(spark, tables_dir, sellers)
    chosen = _chosen(spark, tables_dir, week)
    return wk.rows_of_week(filtered, chosen.week_start if chosen else None)


def previous_week_slice(spark: SparkSession, tables_dir: str, week=None,
                        sellers=None) -> DataFrame:
    """Filtered rows of the chosen week's previous observed week."""
    filtered = _filtered(spark, tables_dir, sellers)
    chosen = _chosen(spark, tables_dir, week)
    return wk.rows_of_week(filtered, chosen.prev_week_start if chosen else None)


# KPIs -----------------------------------------------------------------------

def week_kpis(spark: SparkSession, tables_dir: str, week=None, sellers=None) -> DataFrame:
    """Sales, customers, movements and average ticket of the chosen week."""
    chosen = _chosen(spark, tables_dir, week)
    rows = wk.rows_of_week(_filtered(spark, tables_dir, sellers),
                           chosen.week_start if chosen else None)
    out = kpis.week_kpis(rows, chosen.week_label if chosen else None)
    return out if chosen else _empty_like(out)


def kpi_week_over_week(spark: SparkSession, tables_dir: str, sellers=None) -> DataFrame:
    """Every week's KPIs and their change on the previous observed week."""
    return kpis.kpi_week_over_week(sales_ledger(spark, tables_dir), sellers)


def weekly_trend(spark: SparkSession, tables_dir: str, sellers=None) -> DataFrame:
    """Filtered sales per week, oldest first."""
    return kpis.weekly_trend(_filtered(spark, tables_dir, sellers))


def late_row_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week, rows exported after the week had ended."""
    return kpis.late_row_restatements(sales_ledger(spark, tables_dir))


def late_export_share_by_seller(spark: SparkSession, tables_dir: str, sellers=None) -> DataFrame:
    """Per week and seller, how much was exported after the week had ended."""
    return kpis.late_export_share_by_seller(_filtered(spark, tables_dir, sellers))


def approx_weekly_customers(spark: SparkSession, tables_dir: str, sellers=None) -> DataFrame:
    """Approximate distinct customers per week and per seller-week."""
    return kpis.approx_weekly_customers(_filtered(spark, tables_dir, sellers))


# Products -------------------------------------------------------------------

def _product_comparison(spark, tables_dir, week, sellers, compare=cmp.product_comparison):
    chosen = _chosen(spark, tables_dir, week)
    filtered = _filtered(spark, tables_dir, sellers)
    if chosen is None:
        return _empty_like(compare(filtered, wk.ChosenWeek("", None, None, None)))
    return compare(filtered, chosen)


def product_totals(spark: SparkSession, tables_dir: str, week=None, sellers=None) -> DataFrame:
    """Sales per report product in the chosen week."""
    chosen = _chosen(spark, tables_dir, week)
    rows = wk.rows_of_week(_filtered(spark, tables_dir, sellers),
                           chosen.week_start if chosen else None)
    return cmp.product_totals(rows)


def product_comparison(spark: SparkSession, tables_dir: str, week=None,
                       sellers=None) -> DataFrame:
    """Product sales of the chosen week against its previous observed week."""
    return _product_comparison(spark, tables_dir, week, sellers)


def raw_product_comparison(spark: SparkSession, tables_dir: str, week=None,
                           sellers=None) -> DataFrame:
    """The same by product as typed in the sheet, blanks included, so it covers every sale."""
    return _product_comparison(spark, tables_dir, week, sellers, cmp.raw_product_comparison)


def top_products(spark: SparkSession, tables_dir: str, week=None, sellers=None) -> DataFrame:
    """Ten best-selling products of the chosen week."""
    ranked = rankings.top_products(_product_comparison(spark, tables_dir, week, sellers))
    return ranked.select("rank", "product", "sales", "prev_sales", "delta", "pct")


def product_extremes(spark: SparkSession, tables_dir: str, week=None, sellers=None) -> DataFrame:
    """Five largest and five smallest product changes."""
    return rankings.product_extremes(_product_comparison(spark, tables_dir, week, sellers))


def product_movers(spark: SparkSession, tables_dir: str, week=None, sellers=None) -> DataFrame:
    """Risers and fallers merged, largest fall first."""
    return rankings.product_movers(rankings.product_extremes(
        _product_comparison(spark, tables_dir, week, sellers)))


def product_table(spark: SparkSession, tables_dir: str, week=None, sellers=None) -> DataFrame:
    """Product comparison as display text."""
    return rankings.product_table(_product_comparison(spark, tables_dir, week, sellers))


def product_comparison_all_weeks(spark: SparkSession, tables_dir: str,
                                 sellers=None) -> DataFrame:
    """Product comparison of every week against its own base week."""
    return cmp.product_comparison_all_weeks(sales_ledger(spark, tables_dir), sellers)


def top_products_all_weeks(spark: SparkSession, tables_dir: str, sellers=None) -> DataFrame:
    """Ten best-selling products of every week."""
    ranked = rankings.top_products(product_comparison_all_weeks(spark, tables_dir, sellers),
                                   partition=["week_label"])
    return ranked.select("week_label", "rank", "product", "sales", "prev_sales", "delta", "pct")


def product_demand_forecast(spark: SparkSession, tables_dir: str, sellers=None) -> DataFrame:
    """Each product's sales forecast for the coming week and the last 26 weeks."""
    return forecasts.product_demand_forecast(sales_ledger(spark, tables_dir), sellers)


def default_priority_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured priority products that occur in the ledger, in configured order."""
    return priority.default_priority_products(
        read_table(spark, tables_dir, "priority_products"),
        ledger.product_domain(sales_ledger(spark, tables_dir)))


def priority_pivot(spark: SparkSession, tables_dir: str, products=None,
                   sellers=None) -> DataFrame:
    """Weekly sales of the selected priority products, zero-filled, in long form."""
    lg = sales_ledger(spark, tables_dir)
    if products is None:
        chosen = priority.default_priority_products(
            read_table(spark, tables_dir, "priority_products"), ledger.product_domain(lg))
        products = [r["product"] for r in chosen.orderBy("rank").select("product").collect()]
    return priority.priority_pivot(spark, ledger.select_sellers(lg, sellers), products)


# Customers ------------------------------------------------------------------

def _customer_comparison(spark, tables_dir, week, sellers):
    chosen = _chosen(spark, tables_dir, week)
    filtered = _filtered(spark, tables_dir, sellers)
    if chosen is None:
        return _empty_like(cmp.customer_comparison(
            filtered, wk.ChosenWeek("", None, None, None)))
    return cmp.customer_comparison(filtered, chosen)


def customer_totals(spark: SparkSession, tables_dir: str, week=None, sellers=None) -> DataFrame:
    """Sales per customer key in the chosen week."""
    chosen = _chosen(spark, tables_dir, week)
    rows = wk.rows_of_week(_filtered(spark, tables_dir, sellers),
                           chosen.week_start if chosen else None)
    return cmp.customer_totals(rows)


def customer_first_name(spark: SparkSession, tables_dir: str, sellers=None) -> DataFrame:
    """Earliest spelling of each customer key in the filtered history."""
    return cmp.customer_first_name(_filtered(spark, tables_dir, sellers))


def customer_comparison(spark: SparkSession, tables_dir: str, week=None,
                        sellers=None) -> DataFrame:
    """Customer sales of the chosen week against its previous observed week."""
    return _customer_comparison(spark, tables_dir, week, sellers)


def customer_recent_name_comparison(spark: SparkSession, tables_dir: str, week=None,
                                    sellers=None) -> DataFrame:
    """Customer comparison named by the most recent weeks' first spelling."""
    chosen = _chosen(spark, tables_dir, week)
    filtered = _filtered(spark, tables_dir, sellers)
    if chosen is None:
        return _empty_like(cmp.customer_recent_name_comparison(
            filtered, wk.ChosenWeek("", None, None, None)))
    return cmp.customer_recent_name_comparison(filtered, chosen)


def customer_spelling_totals(spark: SparkSession, tables_dir: str, week=None,
                             sellers=None) -> DataFrame:
    """Sales per customer key and exact spelling in the chosen week."""
    chosen = _chosen(spark, tables_dir, week)
    rows = wk.rows_of_week(_filtered(spark, tables_dir, sellers),
                           chosen.week_start if chosen else None)
    return rankings.spelling_positions(cmp.customer_spelling_totals(rows))


def top_customers(spark: SparkSession, tables_dir: str, week=None, sellers=None) -> DataFrame:
    """Ten best-buying customers of the chosen week."""
    ranked = rankings.top_customers(_customer_comparison(spark, tables_dir, week, sellers))
    return ranked.select("rank", "customer_key", "customer", "sales", "prev_sales", "delta")


def customer_gainers(spark: SparkSession, tables_dir: str, week=None, sellers=None) -> DataFrame:
    """Ten largest customer increases."""
    ranked = rankings.customer_gainers(_customer_comparison(spark, tables_dir, week, sellers))
    return ranked.select("rank", "customer_key", "customer", "sales", "prev_sales", "delta")


def customer_decliners(spark: SparkSession, tables_dir: str, week=None,
                       sellers=None) -> DataFrame:
    """Ten largest customer decreases."""
    ranked = rankings.customer_decliners(_customer_comparison(spark, tables_dir, week, sellers))
    return ranked.select("rank", "customer_key", "customer", "sales", "prev_sales", "delta")


def customer_table(spark: SparkSession, tables_dir: str, week=None, sellers=None) -> DataFrame:
    """Customer comparison as display text."""
    return rankings.customer_table(_customer_comparison(spark, tables_dir, week, sellers))


def customer_comparison_all_weeks(spark: SparkSession, tables_dir: str,
                                  sellers=None) -> DataFrame:
    """Customer comparison of every week against its own base week."""
    return cmp.customer_comparison_all_weeks(sales_ledger(spark, tables_dir), sellers)


def top_customers_all_weeks(spark: SparkSession, tables_dir: str, sellers=None) -> DataFrame:
    """Ten best-buying customers of every week."""
    ranked = rankings.top_customers(customer_comparison_all_weeks(spark, tables_dir, sellers),
                                    partition=["week_label"])
    return ranked.select("week_label", "rank", "customer_key", "customer", "sales",
                         "prev_sales", "delta")


def customer_movers_all_weeks(spark: SparkSession, tables_dir: str, sellers=None) -> DataFrame:
    """Ten largest gains and losses of every week."""
    movers = rankings.customer_movers(customer_comparison_all_weeks(spark, tables_dir, sellers))
    return movers.select("week_label", "direction", "rank", "customer_key", "customer",
                         "sales", "prev_sales", "delta")


# Sellers --------------------------------------------------------------------

def seller_scorecard(spark: SparkSession, tables_dir: str, week=None, sellers=None) -> DataFrame:
    """Per seller in the chosen week: sales, customers, movements, position."""
    chosen = _chosen(spark, tables_dir, week)
    rows = wk.rows_of_week(_filtered(spark, tables_dir, sellers),
                           chosen.week_start if chosen else None)
    return cmp.seller_scorecard(rows)


def seller_rankings(spark: SparkSession, tables_dir: str, week=None, sellers=None) -> DataFrame:
    """Sellers ranked ascending by sales and by customers served."""
    return rankings.seller_rankings(seller_scorecard(spark, tables_dir, week, sellers))


def seller_scorecard_all_weeks(spark: SparkSession, tables_dir: str, sellers=None) -> DataFrame:
    """Seller scorecard of every week."""
    card = cmp.seller_scorecard(_filtered(spark, tables_dir, sellers), by_week=True)
    return card.select("week_label", "seller", "sales", "customers", "movements", "position")


# Customer base and seller trends ---------------------------------------------

def customer_churn_by_week(spark: SparkSession, tables_dir: str, sellers=None) -> DataFrame:
    """New, returning and lost customers of every week against its base week."""
    return cmp.customer_churn_by_week(sales_ledger(spark, tables_dir), sellers)


def seller_week_over_week(spark: SparkSession, tables_dir: str, sellers=None) -> DataFrame:
    """Every seller's weekly KPIs against the previous observed week."""
    return cmp.seller_week_over_week(sales_ledger(spark, tables_dir), sellers)

"""Weekly KPIs: sales, distinct customers, movements and average ticket.

Distinct customers are counted in two aggregation steps, first per
(week, customer_key) and then per week. The first step combines map-side, so
a customer holding a large share of all rows reaches the shuffle as one row
per task and week instead of one row per delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quintal.functions import numbers
from quintal.operators import weeks as wk
from quintal.operators.ledger import SUM_TYPE, count_movements, seller_condition


def zero_sum():
    """A decimal(30,4) zero, the sum of no rows."""
    return F.lit(0).cast(SUM_TYPE)


def customer_week_totals(filtered: DataFrame) -> DataFrame:
    """Sales and movements per (week, customer_key)."""
    return filtered.groupBy("week_start", "customer_key").agg(
        F.sum("amount").alias("sales"), F.count(F.lit(1)).alias("movements"))


def weekly_kpis(filtered: DataFrame) -> DataFrame:
    """Per week with filtered rows: sales, customers, movements."""
    per_week = customer_week_totals(filtered).groupBy("week_start").agg(
        F.sum("sales").cast(SUM_TYPE).alias("sales"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("movements").cast("bigint").alias("movements"),
    )
    return wk.with_week_fields(per_week).select(
        "week_start", "week_label", "sales", "customers", "movements")


def _with_ticket(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_ticket", numbers.safe_ratio(F.col("sales"), F.col("customers")))


def week_kpis(week_rows: DataFrame, week_label: str | None) -> DataFrame:
    """One row of KPIs for one week's filtered rows, zeros when there are none."""
    per_customer = week_rows.groupBy("customer_key").agg(
        F.sum("amount").alias("sales"), F.count(F.lit(1)).alias("movements"))
    totals = per_customer.agg(
        F.coalesce(F.sum("sales"), zero_sum()).cast(SUM_TYPE).alias("sales"),
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("movements"), F.lit(0)).cast("bigint").alias("movements"),
    )
    return _with_ticket(totals).select(
        F.lit(week_label).cast("string").alias("week_label"),
        "sales", "customers", "movements", "avg_ticket")


def kpi_week_over_week(ledger: DataFrame, sellers: list[str] | None = None) -> DataFrame:
    """Every catalog week's KPIs and their % change on the previous observed week.

    One pass over the ledger: rows are summed per (week, customer) with the
    seller filter as a condition, so weeks whose rows all lack a real seller
    stay in with zero KPIs and still serve as the next week's base. The
    per-week result has one row per calendar week, so the previous week comes
    from ``lag`` over that short list, not from a join.
    """
    return kpis_from_customer_weeks(customer_week_summary(ledger, sellers))


def customer_week_summary(ledger: DataFrame, sellers: list[str] | None = None) -> DataFrame:
    """Per (week, customer): filtered sales and movements, over every ledger row.

    Rows outside the seller filter still create their week (with zero
    movements), which keeps weeks without real sellers in the catalog.
    """
    keep = seller_condition(sellers)
    return ledger.groupBy("week_start", "customer_key").agg(
        F.sum(F.when(keep, F.col("amount"))).alias("sales"),
        count_movements(ledger, keep).alias("movements"))


def kpis_from_customer_weeks(per_customer: DataFrame) -> DataFrame:
    """Week-over-week KPIs from a :func:`customer_week_summary`."""
    weekly = per_customer.groupBy("week_start").agg(
        F.coalesce(F.sum("sales"), zero_sum()).cast(SUM_TYPE).alias("sales"),
        F.count_if(F.col("movements") > 0).alias("customers"),
        F.sum("movements").cast("bigint").alias("movements"),
    )
    weekly = wk.with_week_fields(_with_ticket(weekly))
    w = Window.orderBy("week_start")

    def change(name: str):
        return F.coalesce(numbers.pct_change(F.col(name), F.lag(name).over(w)), F.lit(0.0))

    return weekly.select(
        "week_label", "week_start", F.lag("week_label").over(w).alias("previous_week"),
        "sales", "customers", "movements", "avg_ticket",
        change("sales").alias("sales_pct"),
        change("customers").alias("customers_pct"),
        change("movements").alias("movements_pct"),
        change("avg_ticket").alias("avg_ticket_pct"),
    )


def weekly_trend(filtered: DataFrame) -> DataFrame:
    """Filtered sales per week with rows, oldest first (position 1)."""
    per_week = filtered.groupBy("week_start").agg(F.sum("amount").cast(SUM_TYPE).alias("sales"))
    per_week = wk.with_week_fields(per_week).select(*wk.WEEK_COLUMNS, "sales")
    return per_week.withColumn(
        "position", F.row_number().over(Window.orderBy("week_start")).cast("int"))


def _exported_late() -> Column:
    """Whether a row reached the sheet after its week had ended."""
    return F.col("exported_at") >= F.to_timestamp_ntz(F.date_add("week_start", 7))


def late_row_restatements(ledger: DataFrame) -> DataFrame:
    """Per week: rows, rows exported after the week ended, their sales, last export."""
    late = _exported_late()
    per_week = ledger.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), zero_sum()).cast(SUM_TYPE)
        .alias("late_sales"),
        F.max("exported_at").alias("last_exported_at"),
    )
    return wk.with_week_fields(per_week).select(
        "week_start", "week_label", "rows", "late_rows", "late_sales", "last_exported_at")


def late_export_share_by_seller(filtered: DataFrame) -> DataFrame:
    """Per week and seller: the share of rows and of sales exported after the week ended.

    Shares are fractions. Returns can take the share of sales below 0 or above 1.
    """
    late = _exported_late()
    per_seller = filtered.groupBy("week_start", "seller").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.sum("amount").cast(SUM_TYPE).alias("sales"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), zero_sum()).cast(SUM_TYPE)
        .alias("late_sales"),
    )
    return wk.with_week_fields(per_seller).select(
        "week_start", "week_label", "seller", "rows", "late_rows",
        numbers.safe_ratio(F.col("late_rows"), F.col("rows")).alias("late_rows_share"),
        "sales", "late_sales",
        numbers.safe_ratio(F.col("late_sales"), F.col("sales")).alias("late_sales_share"))


def approx_weekly_customers(filtered: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per (week, seller) and per week (seller null).

    HyperLogLog++ sketches merge map-side, so no per-customer state crosses
    the shuffle; ``rsd`` 0.01 keeps estimates well inside a 5% error.
    """
    grouped = filtered.groupingSets(
        [["week_start", "seller"], ["week_start"]], "week_start", "seller",
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_key", rsd).alias("customers_approx"),
    )
    return wk.with_week_fields(grouped).select("week_label", "week_start", "seller", "rows",
                          F.col("customers_approx").cast("bigint").alias("customers_approx"))

"""Partial sums of the ledger that add up: what the weekly report needs, in fewer rows.

Both forms keep the ledger's column names, so report operators take them in
place of ledger rows. Sums of sums are right too, and so are those of several
batches side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.operators.ledger import SUM_TYPE, count_movements


def product_sums(rows: DataFrame) -> DataFrame:
    """Sales per (week, seller, report product)."""
    return rows.groupBy("week_start", "seller", "product_base").agg(F.sum("amount").cast(SUM_TYPE).alias("amount"))


def customer_sums(rows: DataFrame) -> DataFrame:
    """Sales, movements and earliest spelling per (week, seller, customer).

    A customer has few rows in a week, so summing before the shuffle would save
    little and sort all rows of a scan task. Rows are dealt out by key first.
    """
    keys = ["week_start", "seller", "customer_key"]
    return rows.repartition(*keys).groupBy(*keys).agg(
        F.sum("amount").cast(SUM_TYPE).alias("amount"), count_movements(rows).alias("movements"),
        F.min(F.struct("delivery_date", "customer")).alias("first")).select(
        "week_start", "seller", "customer_key", "first.delivery_date", "first.customer", "amount", "movements")

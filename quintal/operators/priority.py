"""Priority products: the default selection and the week x product sales matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quintal.operators.kpis import zero_sum
from quintal.operators.ledger import SUM_TYPE
from quintal.operators.weeks import with_week_fields
from quintal.runtime import reuse

PIVOT_SCHEMA = "week_label string, week_start date, product string, sales decimal(30,4)"


def default_priority_products(priority_products: DataFrame, domain: DataFrame) -> DataFrame:
    """Configured products found in the ledger's product domain, in configured order.

    Matching is exact (case, accents, spaces). A name listed twice keeps its
    smallest position. The configuration list is small; the domain is one row
    per distinct report product.
    """
    present = priority_products.join(domain.select("product"), "product", "left_semi")
    kept = present.groupBy("product").agg(F.min("position").cast("int").alias("position"))
    return kept.withColumn("rank", F.row_number().over(Window.orderBy("position")).cast("int"))


def priority_pivot(spark: SparkSession, filtered: DataFrame, products: list[str]) -> DataFrame:
    """Zero-filled weekly sales of the listed products, one row per (week, product).

    Only weeks and products that occur among the kept rows appear. The pivot
    is built per week from a map of that week's product totals, whose size is
    bounded by the product list, so no week x product join is needed.
    """
    if not products:
        return spark.createDataFrame([], PIVOT_SCHEMA)
    kept = filtered.filter(F.col("product_base").isin(list(dict.fromkeys(products))))
    weekly = reuse(kept.groupBy("week_start", "product_base").agg(
        F.sum("amount").cast(SUM_TYPE).alias("sales")))
    present = sorted(r["product_base"] for r in
                     weekly.select("product_base").distinct().collect())
    if not present:
        return spark.createDataFrame([], PIVOT_SCHEMA)
    per_week = with_week_fields(weekly.groupBy("week_start").agg(
        F.map_from_entries(F.collect_list(F.struct("product_base", "sales"))).alias("m")))
    cells = F.transform(
        F.array(*[F.lit(p) for p in present]),
        lambda p: F.struct(p.alias("product"),
                           F.coalesce(F.element_at(F.col("m"), p), zero_sum()).alias("sales")))
    return per_week.select("week_label", "week_start", F.explode(cells).alias("c")).select(
        "week_label", "week_start", "c.product", F.col("c.sales").cast(SUM_TYPE).alias("sales"))

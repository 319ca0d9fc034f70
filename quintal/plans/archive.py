"""Every week's report at once, from the stored ledger.

The tables of all weeks are computed together, each in one pass, and published as
one snapshot with a folder per week in every table. Opening a past week reads
just that folder; neither the raw sheet nor other weeks are touched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.operators import comparisons as cmp
from quintal.operators import kpis, ledger, rankings
from quintal.operators import weeks as wk
from quintal.operators.kpis import zero_sum
from quintal.plans.ledger_store import stored_ledger, update_ledger_store
from quintal.runtime import new_run_dir, read_table, reuse
from quintal.sources.snapshots import Snapshots

WEEK = "report_week"
ARCHIVE_SCHEMA = "week_label string, week_start date, table_name string, rows bigint, sales decimal(30,4)"


def publish_archive(spark: SparkSession, lg: DataFrame, out_dir: str, sellers: list[str] | None = None) -> DataFrame:
    """Publish ten report tables for every ledger week; returns rows and sales of each table and week.

    A repeated run publishes a new version that replaces the last one as a whole.
    Tables without rows in a week are listed with 0 rows. An empty ledger
    publishes nothing and returns no rows.
    """
    weekly_kpis = reuse(kpis.kpi_week_over_week(lg, sellers))  # a row for every ledger week
    weeks = wk.week_catalog(weekly_kpis).select("week_label", "week_start")
    if not weeks.take(1):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    snapshots = Snapshots(spark, out_dir)
    version, counts, by_week = snapshots.begin(), [], ["week_label"]

    def publish(name: str, table: DataFrame) -> DataFrame:
        path = snapshots.path(version, name)
        (table.withColumn(WEEK, F.col("week_label")).hint("rebalance", WEEK).write.partitionBy(WEEK).parquet(path))
        stored = spark.read.schema(table.schema).parquet(path)
        sales = F.sum("sales") if "sales" in table.columns else F.lit(None)
        counts.append(stored.groupBy("week_label").agg(F.count("*").alias("rows"), sales.cast(ledger.SUM_TYPE).alias("sales"))
                      .withColumn("table_name", F.lit(name)))
        return stored

    publish("kpi_week_over_week", weekly_kpis)
    products = publish("product_comparison", cmp.product_comparison_all_weeks(lg, sellers))
    publish("top_products", rankings.top_products(products, partition=by_week))
    publish("product_movers", rankings.product_movers(rankings.product_extremes(products, partition=by_week), by_week))
    customers = publish("customer_comparison", cmp.customer_comparison_all_weeks(lg, sellers))
    publish("top_customers", rankings.top_customers(customers, partition=by_week))
    publish("customer_gainers", rankings.customer_gainers(customers, partition=by_week))
    publish("customer_decliners", rankings.customer_decliners(customers, partition=by_week))
    sellers_card = publish("seller_scorecard", cmp.seller_scorecard(ledger.select_sellers(lg, sellers), by_week=True))
    publish("seller_rankings", rankings.seller_rankings(sellers_card, by_week))
    snapshots.publish(version)

    names = ["kpi_week_over_week", "product_comparison", "top_products", "product_movers", "customer_comparison",
             "top_customers", "customer_gainers", "customer_decliners", "seller_scorecard", "seller_rankings"]
    listed = weeks.withColumn("table_name", F.explode(F.array(*map(F.lit, names))))
    found = listed.join(reduce(DataFrame.unionByName, counts), ["week_label", "table_name"], "left")
    sales = F.when(F.col("table_name") != "seller_rankings", F.coalesce("sales", zero_sum()))
    return found.select("week_label", "week_start", "table_name", F.coalesce("rows", F.lit(0)).alias("rows"),
                        sales.cast(ledger.SUM_TYPE).alias("sales"))


def open_week(spark: SparkSession, out_dir: str, table: str, week: str) -> DataFrame | None:
    """One week's table of the newest archive, or None before the first one."""
    stored = Snapshots(spark, out_dir).read(table)
    return None if stored is None else stored.where(F.col(WEEK) == week).drop(WEEK)


def weekly_report_archive(spark: SparkSession, tables_dir: str, sellers: list[str] | None = None,
                          store: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Bring the stored ledger up to date and publish the report of every week from it."""
    store = store or new_run_dir(spark, "weekly_report_archive_ledger")
    update_ledger_store(spark, read_table(spark, tables_dir, "deliveries"), store)
    return publish_archive(spark, stored_ledger(spark, store), out_dir or new_run_dir(spark, "weekly_report_archive"), sellers)

"""Next week's sales of each product, from the weeks before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintal.operators.kpis import zero_sum
from quintal.operators.ledger import SUM_TYPE, seller_condition
from quintal.runtime import reuse

# Over how many past weeks a forecast may look.
SPANS = [1, 2, 4, 8, 13, 26]
TEST_WEEKS = 26


def _median(values: Column) -> Column:
    """The middle of a short array, or the mean of its two middle values."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def product_demand_forecast(ledger: DataFrame, sellers: list[str] | None = None,
                            test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Each product's forecast for the coming week, and for the last weeks beside what was sold.

    A forecast is the median of the product's last weeks, which one large order
    doesn't move. Over how many weeks is learned: of ``SPANS``, the one whose
    forecasts for all earlier weeks were off least in sum, so steady products get
    long spans and changing ones short ones. Only weeks before the forecast one count, so late rows for later weeks
    change nothing. Weeks without any ledger row are skipped; in others a product
    without rows sold 0. A product is forecast from the week after its first sale.

    Returns ``week_start, product, sales, forecast``; ``sales`` is null for the
    coming week, the calendar week after the ledger's newest. An empty ledger
    gives no rows.
    """
    rows = ledger.withColumn("kept", seller_condition(sellers) & (F.col("product_base") != ""))
    # One pass for the week catalog and the sales; the result has a row per week and product.
    weekly = reuse(rows.groupBy("week_start", F.when(F.col("kept"), F.col("product_base")).alias("product")).agg(
        F.sum(F.when(F.col("kept"), F.col("amount"))).cast(SUM_TYPE).alias("sales")))
    observed = weekly.select("week_start").distinct()
    newest_first = Window.orderBy(F.desc("week_start"))
    numbered = observed.withColumn("age", F.row_number().over(newest_first)).withColumn("coming", F.lit(False))
    coming = observed.agg(F.date_add(F.max("week_start"), 7).alias("week_start")).where("week_start IS NOT NULL")
    calendar = numbered.unionByName(coming.withColumn("age", F.lit(0)).withColumn("coming", F.lit(True)))

    sold = weekly.where("product IS NOT NULL")
    first = sold.groupBy("product").agg(F.min("week_start").alias("first_week"))
    # The calendar has a row per week, so every product's series is as long as the ledger at most.
    series = first.join(F.broadcast(calendar), F.col("week_start") >= F.col("first_week")).join(
        sold, ["week_start", "product"], "left").select(
        "week_start", "product", "age", "coming", "first_week",
        F.when(~F.col("coming"), F.coalesce("sales", zero_sum())).cast(SUM_TYPE).alias("sales"))

    past = Window.partitionBy("product").orderBy("week_start")
    amount = F.col("sales").cast("double")
    guesses = series.select("*", *[_median(F.collect_list(amount).over(past.rowsBetween(-n, -1))).alias(f"last_{n}") for n in SPANS])
    judged = guesses.select("*", *[
        F.coalesce(F.sum(F.abs(F.col(f"last_{n}") - amount)).over(past.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0.0)).alias(f"off_{n}") for n in SPANS])
    best = F.array_min(F.array(*[F.struct(
        F.col(f"off_{n}").alias("off"), F.lit(-n).alias("longest_first"), F.col(f"last_{n}").alias("forecast")) for n in SPANS]))
    return judged.where((F.col("age") <= test_weeks) & (F.col("week_start") > F.col("first_week"))).select(
        "week_start", "product", "sales", best["forecast"].alias("forecast"))

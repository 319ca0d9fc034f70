"""Rankings, top-k lists and display tables over comparison results.

Every ranking ends with its key as an ascending tie-break, so results are
deterministic. Top-k per week uses ``row_number`` over a window partitioned by
week: Spark plans a per-task group limit before the shuffle, so at most k rows
per week and task are exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quintal.functions import numbers


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank",
          partition: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (per partition key when given), numbered 1..k."""
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(name) <= k)


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """1-based position of every row in a total order, computed in parallel.

    The rows are range-partitioned and sorted; within the sort stage each row
    gets its partition id and a per-partition counter (the low bits of
    ``monotonically_increasing_id``). That numbering is checkpointed to the
    shared checkpoint folder, so every later pass sees the same partitions,
    and a prefix sum over the per-partition counts (one row per partition,
    broadcast) turns local numbers into global positions. A key that holds a
    large share of the rows is spread over several range partitions.
    """
    numbered = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono")).checkpoint(eager=True)
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33) + 1
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    joined = numbered.join(F.broadcast(offsets), "_part")
    return joined.withColumn(name, (F.col("_offset") + local).cast("long")).drop(
        "_part", "_mono", "_offset")


def rank_within(df: DataFrame, key: str, order: list[Column], name: str = "rank") -> DataFrame:
    """0-based rank of each row within its key, without sorting a whole key in one task.

    Uses the global position in (key, order) and subtracts the key's first
    position; the per-key minimum combines map-side.
    """
    positioned = global_position(df, [F.col(key).asc(), *order], "_pos")
    first = positioned.groupBy(key).agg(F.min("_pos").alias("_first"))
    return positioned.join(first, key).withColumn(
        name, F.col("_pos") - F.col("_first")).drop("_pos", "_first")


def by_sales(key: str) -> list[Column]:
    return [F.col("sales").desc(), F.col(key).asc()]


def top_products(comparison: DataFrame, k: int = 10, partition: list[str] | None = None):
    """Best-selling products of a comparison, zero-sales rows allowed."""
    return top_k(comparison, by_sales("product"), k, "rank", partition)


def top_customers(comparison: DataFrame, k: int = 10, partition: list[str] | None = None):
    """Best-buying customers of a comparison."""
    return top_k(comparison, by_sales("customer_key"), k, "rank", partition)


def customer_gainers(comparison: DataFrame, k: int = 10, partition: list[str] | None = None) -> DataFrame:
    """Largest strict increases."""
    return top_k(comparison.filter(F.col("delta") > 0),
                 [F.col("delta").desc(), F.col("customer_key").asc()], k, "rank", partition)


def customer_decliners(comparison: DataFrame, k: int = 10, partition: list[str] | None = None) -> DataFrame:
    """Largest strict decreases, customers who bought nothing this week included."""
    return top_k(comparison.filter(F.col("delta") < 0),
                 [F.col("delta").asc(), F.col("customer_key").asc()], k, "rank", partition)


def customer_movers(comparison_all_weeks: DataFrame, k: int = 10) -> DataFrame:
    """Per week, the k largest gains and the k largest losses."""
    tagged = comparison_all_weeks.filter(F.col("delta") != 0).withColumn(
        "direction", F.when(F.col("delta") > 0, "gain").otherwise("loss"))
    signed = F.when(F.col("direction") == "gain", -F.col("delta")).otherwise(F.col("delta"))
    return top_k(tagged, [signed.asc(), F.col("customer_key").asc()], k, "rank",
                 ["week_label", "direction"])


def product_extremes(comparison: DataFrame, k: int = 5, partition: list[str] | None = None) -> DataFrame:
    """The k largest and k smallest product deltas, with no sign filter."""
    up = top_k(comparison, [F.col("delta").desc(), F.col("product").asc()], k, "rank", partition).withColumn(
        "direction", F.lit("up"))
    down = top_k(comparison, [F.col("delta").asc(), F.col("product").asc()], k, "rank", partition).withColumn(
        "direction", F.lit("down"))
    return up.unionByName(down).select(*(partition or []), "direction", "rank", "product", "delta", "sales",
                                       "prev_sales")


def product_movers(extremes: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Both extreme lists merged, each product once, largest fall first."""
    within = partition or []
    merged = extremes.select(*within, "product", "delta", "sales", "prev_sales").dropDuplicates([*within, "product"])
    w = Window.partitionBy(*within).orderBy(F.col("delta").asc(), F.col("product").asc())
    return merged.select(*within, F.row_number().over(w).cast("int").alias("position"),
                         "product", "delta", "sales", "prev_sales")


def product_table(comparison: DataFrame) -> DataFrame:
    """Product comparison as local-style display text, by current sales."""
    ranked = global_position(comparison, by_sales("product"))
    return ranked.select(
        F.col("position").cast("int").alias("position"), "product",
        numbers.format_integer(F.col("sales")).alias("sales_text"),
        numbers.format_integer(F.col("prev_sales")).alias("prev_sales_text"),
        numbers.format_integer(F.col("delta")).alias("delta_text"),
        numbers.format_percent(F.col("pct")).alias("pct_text"),
    )


def customer_table(comparison: DataFrame) -> DataFrame:
    """Customer comparison as local-style display text, by current sales."""
    ranked = global_position(comparison, by_sales("customer_key"))
    return ranked.select(
        F.col("position").cast("int").alias("position"), "customer_key", "customer",
        numbers.format_integer(F.col("sales")).alias("sales_text"),
        numbers.format_integer(F.col("prev_sales")).alias("prev_sales_text"),
        numbers.format_integer(F.col("delta")).alias("delta_text"),
    )


def seller_rankings(scorecard: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Sellers ranked ascending by sales and by customers served, with labels."""
    within = partition or []
    long = scorecard.select(*within, "seller", F.explode(F.array(
        F.struct(F.lit("sales").alias("ranking"), F.col("sales").alias("value")),
        F.struct(F.lit("customers").alias("ranking"),
                 F.col("customers").cast("decimal(30,4)").alias("value")),
    )).alias("r")).select(*within, "r.ranking", "seller", "r.value")
    w = Window.partitionBy(*within, "ranking").orderBy(F.col("value").asc(), F.col("seller").asc())
    ranked = long.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.select(*within, "ranking", "position", "seller", "value",
                         numbers.format_integer(F.col("value")).alias("label"))


def spelling_positions(spelling_totals: DataFrame) -> DataFrame:
    """Positions of (key, spelling) totals by sales, then key, then spelling."""
    ranked = global_position(spelling_totals, [F.col("sales").desc(), F.col("customer_key").asc(),
                                               F.col("customer").asc()])
    return ranked.withColumn("position", F.col("position").cast("int"))

"""Week-over-week comparisons by product, customer and seller.

For one chosen week both sides come from a single conditional aggregation over
the two weeks' rows (one shuffle, no join). For every week at once, weekly
totals are moved forward one *observed* week through the catalog and
full-outer-joined on (week, key), so products or customers that vanished still
show up with zero current sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quintal.functions import numbers
from quintal.operators import weeks as wk
from quintal.operators.kpis import zero_sum
from quintal.operators.ledger import SUM_TYPE, count_movements, seller_condition
from quintal.operators.weeks import ChosenWeek
from quintal.runtime import reuse

DELTA_TYPE = "decimal(31,4)"


def _two_weeks(filtered: DataFrame, chosen: ChosenWeek) -> DataFrame:
    starts = [chosen.week_start] + ([chosen.prev_week_start] if chosen.prev_week_start else [])
    return filtered.filter(F.col("week_start").isin(starts))


def _is_week(start) -> Column:
    if start is None:
        return F.lit(False)
    return F.col("week_start") == F.lit(start)


def period_totals(filtered: DataFrame, key: str, chosen: ChosenWeek,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """Per key present in either week: sales and prev_sales (0 when absent)."""
    cur, prev = _is_week(chosen.week_start), _is_week(chosen.prev_week_start)
    aggs = [F.sum(F.when(cur, F.col("amount"))).alias("_cur"),
            F.sum(F.when(prev, F.col("amount"))).alias("_prev")]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    grouped = _two_weeks(filtered, chosen).groupBy(key).agg(*aggs)
    return grouped.select(
        key, *(extra or {}).keys(),
        F.coalesce("_cur", zero_sum()).cast(SUM_TYPE).alias("sales"),
        F.coalesce("_prev", zero_sum()).cast(SUM_TYPE).alias("prev_sales"),
    )


def _delta(df: DataFrame) -> DataFrame:
    return df.withColumn("delta", (F.col("sales") - F.col("prev_sales")).cast(DELTA_TYPE))


def product_rows(filtered: DataFrame) -> DataFrame:
    """Rows that take part in product reports: a non-empty report product."""
    return filtered.filter(F.col("product_base") != "")


def product_totals(week_rows: DataFrame) -> DataFrame:
    """Sales per report product in one week's rows."""
    return product_rows(week_rows).groupBy(F.col("product_base").alias("product")).agg(
        F.sum("amount").cast(SUM_TYPE).alias("sales"))


def customer_totals(week_rows: DataFrame) -> DataFrame:
    """Sales per customer key in one week's rows."""
    return week_rows.groupBy("customer_key").agg(F.sum("amount").cast(SUM_TYPE).alias("sales"))


def product_comparison(filtered: DataFrame, chosen: ChosenWeek) -> DataFrame:
    """Both weeks' product totals, the difference and the % change."""
    rows = product_rows(filtered).drop("product").withColumnRenamed("product_base", "product")
    return raw_product_comparison(rows, chosen)


def raw_product_comparison(filtered: DataFrame, chosen: ChosenWeek) -> DataFrame:
    """The same by product as typed in the sheet; blank products form one, so every sale counts."""
    df = _delta(period_totals(filtered, "product", chosen))
    return df.select("product", "sales", "prev_sales", "delta",
                     numbers.pct_change(F.col("sales"), F.col("prev_sales")).alias("pct"))


def customer_first_name(filtered: DataFrame) -> DataFrame:
    """Spelling on each key's earliest delivery; same-day ties by smallest spelling."""
    spellings = filtered.groupBy("customer_key", "customer").agg(F.min("delivery_date").alias("delivery_date"))
    first = spellings.groupBy("customer_key").agg(
        F.min(F.struct("delivery_date", "customer")).alias("_first"))
    return first.select("customer_key", F.col("_first.customer").alias("customer"))


def customer_comparison(filtered: DataFrame, chosen: ChosenWeek) -> DataFrame:
    """Both weeks' customer totals and the difference, under the earliest spelling.

    The earliest spelling needs the whole filtered history, so one aggregation
    over all filtered rows yields the two weeks' sales and the spelling together,
    instead of a second pass and a join. Rows are summed per spelling first: Spark
    would sort all rows of a task to find the smallest (date, spelling) among them.
    """
    cur, prev = _is_week(chosen.week_start), _is_week(chosen.prev_week_start)
    spellings = filtered.groupBy("customer_key", "customer").agg(
        F.sum(F.when(cur, F.col("amount"))).alias("_cur"),
        F.sum(F.when(prev, F.col("amount"))).alias("_prev"),
        F.count_if(cur | prev).alias("_rows"),
        F.min("delivery_date").alias("delivery_date"),
    )
    per_key = spellings.groupBy("customer_key").agg(
        *[F.sum(c).alias(c) for c in ("_cur", "_prev", "_rows")],
        F.min(F.struct("delivery_date", "customer")).alias("_first"),
    ).filter(F.col("_rows") > 0)
    return _delta(per_key.select(
        "customer_key",
        F.coalesce("_first.customer", "customer_key").alias("customer"),
        F.coalesce("_cur", zero_sum()).cast(SUM_TYPE).alias("sales"),
        F.coalesce("_prev", zero_sum()).cast(SUM_TYPE).alias("prev_sales"),
    )).select("customer_key", "customer", "sales", "prev_sales", "delta")


def customer_recent_name_comparison(filtered: DataFrame, chosen: ChosenWeek) -> DataFrame:
    """Customer comparison named by the first spelling of the chosen week, else of the base week.

    Names come out of the same aggregation as the totals, so sales are never
    repeated across spellings.
    """
    first = F.struct("delivery_date", "customer")
    extra = {
        "_cur_first": F.min(F.when(_is_week(chosen.week_start), first)),
        "_prev_first": F.min(F.when(_is_week(chosen.prev_week_start), first)),
    }
    totals = _delta(period_totals(filtered, "customer_key", chosen, extra))
    return totals.select(
        "customer_key",
        F.coalesce("_cur_first.customer", "_prev_first.customer", "customer_key")
        .alias("customer"),
        "sales", "prev_sales", "delta")


def customer_spelling_totals(week_rows: DataFrame) -> DataFrame:
    """Sales per (key, exact spelling) in one week."""
    return week_rows.groupBy("customer_key", "customer").agg(
        F.sum("amount").cast(SUM_TYPE).alias("sales"))


def seller_scorecard(rows: DataFrame, by_week: bool = False) -> DataFrame:
    """Sales, distinct customers and movements per seller (and week), ranked by sales.

    Pre-aggregated per (seller, customer) so a hot customer does not skew the
    distinct count.
    """
    weeks = ["week_start"] if by_week else []
    per_customer = rows.groupBy(*weeks, "seller", "customer_key").agg(
        F.sum("amount").alias("sales"), count_movements(rows).alias("movements"))
    card = per_customer.groupBy(*weeks, "seller").agg(
        F.sum("sales").cast(SUM_TYPE).alias("sales"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("movements").cast("bigint").alias("movements"),
    )
    if by_week:
        card = wk.with_week_fields(card).drop("iso_year", "iso_week")
    w = Window.partitionBy(*weeks).orderBy(F.col("sales").desc(), F.col("seller").asc())
    return card.withColumn("position", F.row_number().over(w).cast("int"))


def key_week_summary(ledger: DataFrame, key: str, keep: Column,
                     first_spelling: bool = False) -> DataFrame:
    """One pass over the whole ledger: per (week_start, key), sales and rows kept by ``keep``.

    Every ledger week appears (``kept`` 0 where the filter keeps nothing), so
    the week catalog, the weekly totals and the earliest spellings all come
    from this one aggregate instead of separate scans. Partial aggregation
    keeps a hot key to one row per task and week.
    """
    aggs = [F.sum(F.when(keep, F.col("amount"))).alias("sales"), F.count_if(keep).alias("kept")]
    if first_spelling:
        aggs.append(F.min(F.when(keep, F.struct("delivery_date", "customer"))).alias("first"))
    return reuse(ledger.groupBy("week_start", key).agg(*aggs))


def summary_catalog(summary: DataFrame) -> DataFrame:
    """The week catalog (week_start only) of a key-week summary."""
    return summary.select("week_start").distinct()


def _all_weeks(summary: DataFrame, key: str) -> DataFrame:
    totals = summary.filter(F.col("kept") > 0).select("week_start", key, "sales")
    forward = wk.next_observed_week(summary_catalog(summary))
    moved = totals.join(forward, "week_start").select(
        F.col("next_week_start").alias("week_start"), key, F.col("sales").alias("prev"))
    return totals.join(moved, ["week_start", key], "full")


def all_weeks_comparison(summary: DataFrame, key: str) -> DataFrame:
    """For every ledger week: per key, sales of the week and of its previous observed week."""
    both = wk.with_week_fields(_all_weeks(summary, key))
    return _delta(both.select(
        "week_label", "week_start", key,
        F.coalesce("sales", zero_sum()).cast(SUM_TYPE).alias("sales"),
        F.coalesce("prev", zero_sum()).cast(SUM_TYPE).alias("prev_sales"),
    ))


def product_comparison_all_weeks(ledger: DataFrame, sellers: list[str] | None = None) -> DataFrame:
    """Product comparison of every ledger week against its own base week."""
    rows = ledger.drop("product").withColumnRenamed("product_base", "product")
    keep = seller_condition(sellers) & (F.col("product") != "")
    summary = key_week_summary(rows, "product", keep)
    df = all_weeks_comparison(summary, "product")
    return df.select("week_label", "product", "sales", "prev_sales", "delta",
                     numbers.pct_change(F.col("sales"), F.col("prev_sales")).alias("pct"))


def _first_names(summary: DataFrame) -> DataFrame:
    first = summary.filter(F.col("kept") > 0).groupBy("customer_key").agg(
        F.min("first").alias("_first"))
    return first.select("customer_key", F.col("_first.customer").alias("customer"))


def customer_comparison_all_weeks(ledger: DataFrame,
                                  sellers: list[str] | None = None) -> DataFrame:
    """Customer comparison of every ledger week, named by the earliest spelling overall."""
    summary = key_week_summary(ledger, "customer_key", seller_condition(sellers),
                               first_spelling=True)
    df = all_weeks_comparison(summary, "customer_key")
    named = df.join(_first_names(summary), "customer_key", "left")
    return named.select("week_label", "customer_key",
                        F.coalesce("customer", "customer_key").alias("customer"),
                        "sales", "prev_sales", "delta")


def customer_churn_by_week(ledger: DataFrame, sellers: list[str] | None = None) -> DataFrame:
    """Per ledger week: customers who are new, returning or lost against the base week.

    A customer is present in a week when it has filtered rows there. New:
    present now, absent in the previous observed week; returning: present in
    both; lost: present only in the previous week. Sales of new and returning
    customers and the base-week sales of lost ones show what each group is worth.
    """
    summary = key_week_summary(ledger, "customer_key", seller_condition(sellers))
    both = _all_weeks(summary, "customer_key")
    now, before = F.col("sales").isNotNull(), F.col("prev").isNotNull()
    per_week = both.groupBy("week_start").agg(
        F.count_if(now & ~before).alias("new_customers"),
        F.count_if(now & before).alias("returning_customers"),
        F.count_if(~now & before).alias("lost_customers"),
        F.sum(F.when(now & ~before, F.col("sales"))).alias("new_sales"),
        F.sum(F.when(now & before, F.col("sales"))).alias("returning_sales"),
        F.sum(F.when(~now & before, F.col("prev"))).alias("lost_prev_sales"),
    )
    weeks = wk.with_week_fields(summary_catalog(summary))
    return weeks.join(per_week, "week_start", "left").select(
        "week_label", "week_start",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("new_customers", "returning_customers", "lost_customers")],
        *[F.coalesce(c, zero_sum()).cast(SUM_TYPE).alias(c)
          for c in ("new_sales", "returning_sales", "lost_prev_sales")],
    )


def seller_week_over_week(ledger: DataFrame, sellers: list[str] | None = None) -> DataFrame:
    """Each seller's weekly sales, customers and movements against the previous observed week.

    One row per (ledger week, seller) where the seller had rows in the week or
    in its base week; a seller absent from the base week shows 0% change.
    """
    keep = seller_condition(sellers)
    per_customer = reuse(ledger.groupBy("week_start", "seller", "customer_key").agg(
        F.sum(F.when(keep, F.col("amount"))).alias("sales"),
        F.count_if(keep).alias("movements")))
    card = per_customer.filter(F.col("movements") > 0).groupBy("week_start", "seller").agg(
        F.sum("sales").cast(SUM_TYPE).alias("sales"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("movements").cast("bigint").alias("movements"))
    catalog = per_customer.select("week_start").distinct()
    forward = wk.next_observed_week(catalog)
    moved = card.join(forward, "week_start").select(
        F.col("next_week_start").alias("week_start"), "seller",
        F.col("sales").alias("prev_sales"), F.col("customers").alias("prev_customers"),
        F.col("movements").alias("prev_movements"))
    both = wk.with_week_fields(card.join(moved, ["week_start", "seller"], "full"))
    filled = both.select(
        "week_label", "week_start", "seller",
        F.coalesce("sales", zero_sum()).cast(SUM_TYPE).alias("sales"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("movements", F.lit(0)).cast("bigint").alias("movements"),
        F.coalesce("prev_sales", zero_sum()).cast(SUM_TYPE).alias("prev_sales"),
        F.coalesce("prev_customers", F.lit(0)).cast("bigint").alias("prev_customers"),
        F.coalesce("prev_movements", F.lit(0)).cast("bigint").alias("prev_movements"),
    )
    return filled.select(
        "*",
        numbers.pct_change(F.col("sales"), F.col("prev_sales")).alias("sales_pct"),
        numbers.pct_change(F.col("customers"), F.col("prev_customers")).alias("customers_pct"),
        numbers.pct_change(F.col("movements"), F.col("prev_movements")).alias("movements_pct"),
    )

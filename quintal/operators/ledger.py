"""The cleaned sales ledger and the audits built directly on it.

``clean_sales`` is one narrow projection plus one filter: no shuffle, so it
runs inside a single whole-stage-codegen span next to the parquet scan and
works unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quintal.functions import dates, numbers, text
from quintal.runtime import reuse

# Ledger columns in order, with the cleaned types.
LEDGER_COLUMNS = [
    "delivery_date", "customer", "customer_key", "product", "product_base", "amount",
    "seller", "iso_year", "iso_week", "week_label", "week_start", "note", "exported_at",
]
# Raw sheet columns of the deliveries table.
RAW_COLUMNS = [
    "delivery_date", "customer", "product", "amount", "seller", "product_override",
    "note", "exported_at",
]
SUM_TYPE = "decimal(30,4)"


def cleaned_columns(raw: DataFrame, product_base: Column | None = None) -> list[Column]:
    """Cleaned sheet columns, before the undated rows are dropped.

    ``product_base`` defaults to the cleaned override column; a blank override
    stays blank and never falls back to the product.
    """
    d = dates.parse_delivery_date(F.col("delivery_date"))
    customer = text.strip_text(F.col("customer"))
    if product_base is None:
        product_base = text.strip_text(F.col("product_override"))
    return [
        d.alias("delivery_date"),
        customer.alias("customer"),
        text.customer_key(customer).alias("customer_key"),
        text.strip_text(F.col("product")).alias("product"),
        product_base.alias("product_base"),
        numbers.parse_amount(F.col("amount")).alias("amount"),
        text.strip_text(F.col("seller")).alias("seller"),
    ]


def with_week_fields(df: DataFrame) -> DataFrame:
    """Add ISO year, week, label and Monday start from ``delivery_date``."""
    d = F.col("delivery_date")
    return df.withColumns({
        "iso_year": dates.iso_year(d),
        "iso_week": dates.iso_week(d),
        "week_label": dates.week_label_of(d),
        "week_start": dates.week_start(d),
    })


def clean_sales(deliveries: DataFrame) -> DataFrame:
    """Typed ledger rows with ISO week fields; rows whose date fails are dropped.

    Repeated sheet rows stay repeated: in the sheet they are separate deliveries.
    """
    df = deliveries.select(*cleaned_columns(deliveries), "note", "exported_at")
    df = df.filter(F.col("delivery_date").isNotNull())
    return with_week_fields(df).select(*LEDGER_COLUMNS)


def seller_condition(sellers: list[str] | None = None) -> Column:
    """True for rows of real sellers, and with a list only of those sellers."""
    real = text.is_real_seller(F.col("seller"))
    if sellers is None:
        return real
    if not sellers:
        return F.lit(False)
    return real & F.col("seller").isin(list(sellers))


def count_movements(rows: DataFrame, keep: Column | None = None) -> Column:
    """How many deliveries some rows stand for: summed rows know theirs, others are one each."""
    if "movements" in rows.columns:
        counted = F.col("movements") if keep is None else F.when(keep, F.col("movements"))
        return F.coalesce(F.sum(counted), F.lit(0)).cast("bigint")
    return F.count(F.lit(1)) if keep is None else F.count_if(keep)


def select_sellers(ledger: DataFrame, sellers: list[str] | None = None) -> DataFrame:
    """Rows of real sellers; with a list, only those sellers (exact, case-sensitive).

    ``None`` keeps every real seller; an empty list keeps nothing.
    """
    return ledger.filter(seller_condition(sellers))


def seller_domain(ledger: DataFrame) -> DataFrame:
    """Distinct real sellers, ranked by code point (seller, position)."""
    sellers = select_sellers(ledger).select("seller").distinct()
    return sellers.withColumn(
        "position", F.row_number().over(Window.orderBy("seller")).cast("int"))


def product_domain(ledger: DataFrame) -> DataFrame:
    """Distinct non-empty report products of the whole ledger (product, position)."""
    products = (ledger.filter(F.col("product_base") != "")
                .select(F.col("product_base").alias("product")).distinct())
    return products.withColumn(
        "position", F.row_number().over(Window.orderBy("product")).cast("int"))


def load_diagnostics(spark: SparkSession, deliveries: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The table's column names and every distinct cleaned seller of dated rows.

    Blank and 'sin dato' sellers are listed too, so a user sees why rows leave
    the seller-based reports. ``ledger`` may hold the same rows cleaned already,
    or their sums per seller; then the sheet isn't parsed again.
    """
    columns = spark.createDataFrame(
        [("column", c) for c in deliveries.columns],
        "kind string, value string")
    if ledger is None:
        dated = deliveries.filter(dates.parse_delivery_date(F.col("delivery_date")).isNotNull())
        ledger = dated.select(text.strip_text(F.col("seller")).alias("seller"))
    sellers = ledger.select(F.lit("seller").alias("kind"), F.col("seller").alias("value")).distinct()
    return columns.unionByName(sellers)


def ledger_preview(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` ledger rows in date order with a 1-based position.

    A top-n sort: Spark keeps only n rows per task before the final merge.
    """
    order = [F.col(c).asc() for c in ("delivery_date", "exported_at", "customer", "product",
                                      "amount", "seller", "product_base")]
    top = ledger.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "delivery_date", "customer", "product", "product_base", "amount", "seller",
        "week_label", "exported_at",
    )


def row_copies(deliveries: DataFrame) -> DataFrame:
    """Every distinct raw row (nulls equal) with its number of copies.

    Few rows repeat, so counting before the shuffle would hold nearly all rows of
    a scan task in memory. Rows are dealt out first and counted where they arrive.
    """
    return deliveries.repartition(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))


def repeated_rows(deliveries: DataFrame) -> DataFrame:
    """Groups of raw rows identical in every column (nulls equal), with their size."""
    return row_copies(deliveries).filter(F.col("copies") > 1)


def cleaning_audit(spark: SparkSession, deliveries: DataFrame) -> DataFrame:
    """Raw rows touched by each cleaning rule; always eight issues.

    One pass: rows are grouped on every column first (needed anyway to count
    repeats), and each rule is then counted once per distinct row, weighted by
    its number of copies.
    """
    copies = row_copies(deliveries)
    amount_blank = F.coalesce(text.strip_or_null(F.col("amount")), F.lit("")) == ""
    rules = {
        "bad_date": dates.parse_delivery_date(F.col("delivery_date")).isNull(),
        "amount_zeroed": ~amount_blank & numbers.amount_or_null(F.col("amount")).isNull(),
        "amount_blank": amount_blank,
        "customer_blank": text.strip_text(F.col("customer")) == "",
        "seller_not_real": ~text.is_real_seller(text.strip_text(F.col("seller"))),
        "product_base_blank": text.strip_text(F.col("product_override")) == "",
    }
    weighted = [F.sum(F.col("copies")).alias("rows")]
    weighted += [F.sum(F.when(cond, F.col("copies")).otherwise(0)).alias(name)
                 for name, cond in rules.items()]
    weighted.append(F.sum(F.col("copies") - 1).alias("repeated"))
    counts = copies.agg(*weighted)
    issues = ["rows", *rules, "repeated"]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("issue"), F.coalesce(F.col(i), F.lit(0)).cast("bigint").alias("rows"))
        for i in issues
    ])).alias("r")).select("r.issue", "r.rows")


def product_mapping(ledger: DataFrame) -> DataFrame:
    """Raw product -> report product pairs with row counts and sales."""
    return ledger.groupBy("product", "product_base").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(SUM_TYPE).alias("sales"))


def customer_spelling_variants(ledger: DataFrame) -> DataFrame:
    """Customer keys written more than one way, with their sorted spellings.

    Pre-aggregating on (key, spelling) keeps a hot customer to one row per
    spelling before the per-key shuffle.
    """
    spellings = ledger.groupBy("customer_key", "customer").agg(F.count(F.lit(1)).alias("n"))
    per_key = spellings.groupBy("customer_key").agg(
        F.array_sort(F.collect_list("customer")).alias("spellings"),
        F.count(F.lit(1)).cast("int").alias("spelling_count"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return per_key.filter(F.col("spelling_count") >= 2)


def customer_duplicate_candidates(ledger: DataFrame) -> DataFrame:
    """Pairs of customer keys whose slugs are equal or one edit apart, with their rows.

    Slugs that close share a text once at most one character is left out of each,
    so pairs come from an equi-join on those texts and are then checked.
    """
    slug = F.col("slug")
    keys = reuse(ledger.groupBy("customer_key").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "slug", text.customer_slug(F.col("customer_key"))).filter(slug.isNotNull()))
    shorter = F.transform(F.sequence(F.lit(1), F.length(slug)), lambda i: F.concat(
        F.substr(slug, F.lit(1), i - 1), F.substr(slug, i + 1)))
    near = keys.withColumn("near", F.explode(F.array_distinct(F.concat(F.array(slug), shorter))))
    a = near.select("near", *[F.col(c).alias(f"{c}_a") for c in keys.columns])
    b = near.select("near", *[F.col(c).alias(f"{c}_b") for c in keys.columns])
    edits = F.levenshtein("slug_a", "slug_b")
    pairs = a.join(b, "near").filter((F.col("customer_key_a") < F.col("customer_key_b")) & (edits <= 1))
    return pairs.select(F.col("customer_key_a").alias("key_a"), F.col("customer_key_b").alias("key_b"),
                        edits.alias("edits"), "rows_a", "rows_b").distinct()


def parse_delivery_dates(deliveries: DataFrame) -> DataFrame:
    """How each distinct raw date text is read, with its row count."""
    return (deliveries.groupBy(F.col("delivery_date").alias("raw"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw", dates.parse_delivery_date(F.col("raw")).alias("parsed"), "rows"))


def parse_amounts(deliveries: DataFrame) -> DataFrame:
    """How each distinct raw amount text is read, flagging texts that become zero."""
    grouped = deliveries.groupBy(F.col("amount").alias("raw")).agg(
        F.count(F.lit(1)).alias("rows"))
    parsed = numbers.amount_or_null(F.col("raw"))
    return grouped.select(
        "raw",
        numbers.parse_amount(F.col("raw")).alias("amount"),
        parsed.isNull().alias("zeroed"),
        "rows",
    )


def customer_keys(deliveries: DataFrame) -> DataFrame:
    """Each distinct raw customer text with its cleaned name and key."""
    grouped = deliveries.groupBy(F.col("customer").alias("raw")).agg(
        F.count(F.lit(1)).alias("rows"))
    cleaned = text.strip_text(F.col("raw"))
    return grouped.select(
        "raw", cleaned.alias("customer"), text.customer_key(cleaned).alias("customer_key"),
        "rows")


SHEET_LEDGER_COLUMNS = [
    "file_name", "record_no", "delivery_date", "customer", "customer_key", "product",
    "product_base", "amount", "seller", "iso_year", "iso_week", "week_label", "week_start",
]


def clean_sheet_records(records: DataFrame) -> DataFrame:
    """Ledger rows of raw sheet-export records, by the same rules as ``clean_sales``.

    ``records`` carries a per-file ``has_override`` flag: without a report
    product column the cleaned product is used; with one, the cleaned override,
    even when blank.
    """
    product_base = F.when(
        F.col("has_override"), text.strip_text(F.col("product_override"))
    ).otherwise(text.strip_text(F.col("product")))
    df = records.select("file_name", "record_no", *cleaned_columns(records, product_base))
    df = df.filter(F.col("delivery_date").isNotNull())
    return with_week_fields(df).select(*SHEET_LEDGER_COLUMNS)

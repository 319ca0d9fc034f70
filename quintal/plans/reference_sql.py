"""Reference SQL (DuckDB dialect) stating what the sales-report and collector jobs return.

Each constant is a complete query over tables registered under their own names
(``deliveries``, ``priority_products``, ``worklist_files``, ...). The tests run
them in DuckDB over the same parquet files and compare with the Spark jobs.
Reports that take a week use the default: the newest week of the ledger.
"""

from __future__ import annotations

# Unicode whitespace for RE2: ASCII spaces and controls, vertical tab, separators, NEL.
WS = r"[\s\x{0B}\pZ\x{85}]"
# Date shapes read by the ledger (same as the Spark job).
_TIME = r"(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})" + _TIME + "$"
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})" + _TIME + "$"
PLAIN_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"
REAL_SELLER = "lower(seller) NOT IN ('', 'sin dato')"


def strip(c: str) -> str:
    return "regexp_replace(" + c + ", '^" + WS + "+|" + WS + "+$', '', 'g')"


def parse_date(c: str) -> str:
    t = strip(c)
    year = "regexp_extract(" + t + ", '^[0-9]+/[0-9]+/([0-9]+)', 1)"
    return (
        "CASE WHEN regexp_matches(" + t + ", '" + DAY_FIRST + "') THEN "
        "try_cast(printf('%04d-%02d-%02d', "
        "CAST(CASE WHEN length(" + year + ") = 2 THEN '20' || " + year + " ELSE " + year
        + " END AS INTEGER), "
        "CAST(regexp_extract(" + t + ", '^[0-9]+/([0-9]+)/', 1) AS INTEGER), "
        "CAST(regexp_extract(" + t + ", '^([0-9]+)/', 1) AS INTEGER)) AS DATE) "
        "WHEN regexp_matches(" + t + ", '" + ISO_DATE + "') THEN try_cast(substr(" + t
        + ", 1, 10) AS DATE) END"
    )


def amount_or_null(c: str) -> str:
    t = strip(c)
    return ("CASE WHEN regexp_matches(" + t + ", '" + PLAIN_DECIMAL + "') THEN try_cast(" + t
            + " AS DECIMAL(20,4)) END")


def customer_key(c: str) -> str:
    return "upper(trim(regexp_replace(" + c + ", '[\\s\\pZ\\x{85}-]+', ' ', 'g')))"


LEDGER = f"""
SELECT delivery_date, customer, {customer_key('customer')} AS customer_key, product, product_base,
       amount, seller,
       CAST(isoyear(delivery_date) AS INTEGER) AS iso_year,
       CAST(week(delivery_date) AS INTEGER) AS iso_week,
       printf('%d-S%02d', isoyear(delivery_date), week(delivery_date)) AS week_label,
       CAST(date_trunc('week', delivery_date) AS DATE) AS week_start,
       note, exported_at
FROM (
  SELECT {parse_date('delivery_date')} AS delivery_date,
         {strip("coalesce(customer, '')")} AS customer,
         {strip("coalesce(product, '')")} AS product,
         {strip("coalesce(product_override, '')")} AS product_base,
         coalesce({amount_or_null('amount')}, 0::DECIMAL(20,4)) AS amount,
         {strip("coalesce(seller, '')")} AS seller,
         note, exported_at
  FROM deliveries
) WHERE delivery_date IS NOT NULL
"""

# Shared building blocks: ledger, filtered rows, catalog with base weeks, chosen week.
BASE = f"""
WITH ledger AS ({LEDGER}),
filtered AS (SELECT * FROM ledger WHERE {REAL_SELLER}),
catalog AS (SELECT DISTINCT iso_year, iso_week, week_label, week_start FROM ledger),
weeks AS (
  SELECT *, lag(week_label) OVER (ORDER BY week_start) AS prev_week_label,
            lag(week_start) OVER (ORDER BY week_start) AS prev_week_start
  FROM catalog),
chosen AS (SELECT * FROM weeks ORDER BY week_start DESC LIMIT 1),
cur_rows AS (SELECT * FROM filtered WHERE week_start = (SELECT week_start FROM chosen)),
prev_rows AS (SELECT * FROM filtered WHERE week_start = (SELECT prev_week_start FROM chosen))
"""


def pct(cur: str, prev: str) -> str:
    return (f"CASE WHEN {prev} = 0 OR {prev} IS NULL THEN 0.0 "
            f"ELSE CAST({cur} - {prev} AS DOUBLE) / CAST({prev} AS DOUBLE) * 100 END")


def fmt_int(x: str) -> str:
    return (f"replace(format('{{:,}}', CAST(round_even(CAST(coalesce({x}, 0) AS DECIMAL(38,4)), 0)"
            f" AS HUGEINT)), ',', '.')")


CLEAN_SALES = BASE + "SELECT * FROM ledger"

SELECT_SELLERS = BASE + "SELECT * FROM filtered"

WEEK_CATALOG = BASE + """
SELECT iso_year, iso_week, week_label, week_start,
       CAST(row_number() OVER (ORDER BY week_start DESC) AS INTEGER) AS position
FROM catalog"""

PREVIOUS_OBSERVED_WEEK = BASE + """
SELECT week_label, week_start, prev_week_label, prev_week_start FROM weeks"""

RESOLVE_WEEK = BASE + """
SELECT iso_year, iso_week, week_label, week_start, prev_week_label, prev_week_start FROM chosen"""

WEEK_SLICE = BASE + "SELECT * FROM cur_rows"

PREVIOUS_WEEK_SLICE = BASE + "SELECT * FROM prev_rows"

WEEK_KPIS = BASE + """
SELECT (SELECT week_label FROM chosen) AS week_label,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(30,4)) AS sales,
       count(DISTINCT customer_key) AS customers,
       count(*) AS movements,
       CASE WHEN count(DISTINCT customer_key) = 0 THEN 0.0
            ELSE CAST(coalesce(sum(amount), 0) AS DOUBLE) / count(DISTINCT customer_key) END
         AS avg_ticket
FROM cur_rows"""

KPI_WEEK_OVER_WEEK = BASE + f""",
k AS (SELECT week_start, sum(amount) AS sales, count(DISTINCT customer_key) AS customers,
             count(*) AS movements FROM filtered GROUP BY week_start),
cur AS (
  SELECT w.week_label, w.week_start, w.prev_week_label, w.prev_week_start,
         CAST(coalesce(k.sales, 0) AS DECIMAL(30,4)) AS sales,
         coalesce(k.customers, 0) AS customers, coalesce(k.movements, 0) AS movements,
         CASE WHEN coalesce(k.customers, 0) = 0 THEN 0.0
              ELSE CAST(k.sales AS DOUBLE) / CAST(k.customers AS DOUBLE) END AS avg_ticket
  FROM weeks w LEFT JOIN k USING (week_start))
SELECT a.week_label, a.week_start, a.prev_week_label AS previous_week, a.sales, a.customers,
       a.movements, a.avg_ticket,
       {pct('a.sales', 'b.sales')} AS sales_pct,
       {pct('a.customers', 'b.customers')} AS customers_pct,
       {pct('a.movements', 'b.movements')} AS movements_pct,
       {pct('a.avg_ticket', 'b.avg_ticket')} AS avg_ticket_pct
FROM cur a LEFT JOIN cur b ON a.prev_week_start = b.week_start"""

WEEKLY_TREND = BASE + """
SELECT iso_year, iso_week, week_label, week_start, CAST(sum(amount) AS DECIMAL(30,4)) AS sales,
       CAST(row_number() OVER (ORDER BY week_start) AS INTEGER) AS position
FROM filtered GROUP BY iso_year, iso_week, week_label, week_start"""

WEEK_GAPS = BASE + """
SELECT CAST(g AS DATE) AS week_start, printf('%d-S%02d', isoyear(g), week(g)) AS week_label
FROM (SELECT unnest(generate_series(min(week_start) + 7, max(week_start) - 7, INTERVAL 7 DAY)) AS g
      FROM catalog HAVING max(week_start) - min(week_start) >= 14)
WHERE CAST(g AS DATE) NOT IN (SELECT week_start FROM catalog)"""

WEEK_LABELS = BASE + """
SELECT delivery_date, CAST(isoyear(delivery_date) AS INTEGER) AS iso_year,
       CAST(week(delivery_date) AS INTEGER) AS iso_week,
       printf('%d-S%02d', isoyear(delivery_date), week(delivery_date)) AS week_label,
       CAST(date_trunc('week', delivery_date) AS DATE) AS week_start,
       CAST(date_trunc('week', delivery_date) AS DATE) + 6 AS week_end,
       strftime(date_trunc('week', delivery_date), '%d/%m/%Y') || ' al ' ||
       strftime(CAST(date_trunc('week', delivery_date) AS DATE) + 6, '%d/%m/%Y') AS week_range
FROM (SELECT DISTINCT delivery_date FROM ledger)"""

SELLER_DOMAIN = BASE + """
SELECT seller, CAST(row_number() OVER (ORDER BY seller) AS INTEGER) AS position
FROM (SELECT DISTINCT seller FROM filtered)"""

PRODUCT_DOMAIN = BASE + """
SELECT product, CAST(row_number() OVER (ORDER BY product) AS INTEGER) AS position
FROM (SELECT DISTINCT product_base AS product FROM ledger WHERE product_base <> '')"""

LATE_ROW_RESTATEMENTS = BASE + """
SELECT week_start, week_label, count(*) AS rows,
       count(*) FILTER (WHERE exported_at >= CAST(week_start + 7 AS TIMESTAMP)) AS late_rows,
       CAST(coalesce(sum(amount) FILTER (WHERE exported_at >= CAST(week_start + 7 AS TIMESTAMP)), 0)
            AS DECIMAL(30,4)) AS late_sales,
       max(exported_at) AS last_exported_at
FROM ledger GROUP BY week_start, week_label"""

PRODUCT_MAPPING = BASE + """
SELECT product, product_base, count(*) AS rows, CAST(sum(amount) AS DECIMAL(30,4)) AS sales
FROM ledger GROUP BY product, product_base"""

CUSTOMER_SPELLING_VARIANTS = BASE + """
SELECT customer_key, list_sort(list(DISTINCT customer)) AS spellings,
       CAST(count(DISTINCT customer) AS INTEGER) AS spelling_count, count(*) AS rows
FROM ledger GROUP BY customer_key HAVING count(DISTINCT customer) >= 2"""

REPEATED_LEDGER_ROWS = """
SELECT delivery_date, customer, product, amount, seller, product_override, note, exported_at,
       count(*) AS copies
FROM deliveries
GROUP BY ALL HAVING count(*) > 1"""

PARSE_DELIVERY_DATES = f"""
SELECT raw, {parse_date('raw')} AS parsed, rows
FROM (SELECT delivery_date AS raw, count(*) AS rows FROM deliveries GROUP BY delivery_date)"""

PARSE_AMOUNTS = f"""
SELECT raw, coalesce({amount_or_null('raw')}, 0::DECIMAL(20,4)) AS amount,
       ({amount_or_null('raw')}) IS NULL AS zeroed, rows
FROM (SELECT amount AS raw, count(*) AS rows FROM deliveries GROUP BY amount)"""

CUSTOMER_KEYS = f"""
SELECT raw, c AS customer, {customer_key('c')} AS customer_key, rows
FROM (SELECT raw, {strip("coalesce(raw, '')")} AS c, rows
      FROM (SELECT customer AS raw, count(*) AS rows FROM deliveries GROUP BY customer))"""

CLEANING_AUDIT = f"""
WITH d AS (
  SELECT {parse_date('delivery_date')} IS NULL AS bad_date,
         coalesce({strip('amount')}, '') = '' AS amount_blank,
         ({amount_or_null('amount')}) IS NULL AS amount_failed,
         {strip("coalesce(customer, '')")} = '' AS customer_blank,
         lower({strip("coalesce(seller, '')")}) IN ('', 'sin dato') AS seller_not_real,
         {strip("coalesce(product_override, '')")} = '' AS product_base_blank
  FROM deliveries),
rep AS (SELECT coalesce(sum(n - 1), 0) AS repeated FROM (
  SELECT count(*) AS n FROM deliveries
  GROUP BY delivery_date, customer, product, amount, seller, product_override, note, exported_at
  HAVING count(*) > 1))
SELECT 'rows' AS issue, count(*) AS rows FROM d
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE bad_date) FROM d
UNION ALL SELECT 'amount_zeroed', count(*) FILTER (WHERE NOT amount_blank AND amount_failed) FROM d
UNION ALL SELECT 'amount_blank', count(*) FILTER (WHERE amount_blank) FROM d
UNION ALL SELECT 'customer_blank', count(*) FILTER (WHERE customer_blank) FROM d
UNION ALL SELECT 'seller_not_real', count(*) FILTER (WHERE seller_not_real) FROM d
UNION ALL SELECT 'product_base_blank', count(*) FILTER (WHERE product_base_blank) FROM d
UNION ALL SELECT 'repeated', CAST(repeated AS BIGINT) FROM rep"""

LOAD_DIAGNOSTICS = f"""
SELECT 'column' AS kind, column_name AS value
FROM (DESCRIBE SELECT * FROM deliveries)
UNION
SELECT DISTINCT 'seller', {strip("coalesce(seller, '')")}
FROM deliveries WHERE {parse_date('delivery_date')} IS NOT NULL"""

# Products ------------------------------------------------------------------

_PRODUCT_CMP = """,
pc AS (SELECT product_base AS product, sum(amount) AS s FROM cur_rows
       WHERE product_base <> '' GROUP BY product_base),
pp AS (SELECT product_base AS product, sum(amount) AS s FROM prev_rows
       WHERE product_base <> '' GROUP BY product_base),
product_cmp AS (
  SELECT product, sales, prev_sales, CAST(sales - prev_sales AS DECIMAL(31,4)) AS delta,
         """ + pct("sales", "prev_sales") + """ AS pct
  FROM (SELECT coalesce(pc.product, pp.product) AS product,
               CAST(coalesce(pc.s, 0) AS DECIMAL(30,4)) AS sales,
               CAST(coalesce(pp.s, 0) AS DECIMAL(30,4)) AS prev_sales
        FROM pc FULL JOIN pp ON pc.product = pp.product))
"""

PRODUCT_TOTALS = BASE + """
SELECT product_base AS product, CAST(sum(amount) AS DECIMAL(30,4)) AS sales
FROM cur_rows WHERE product_base <> '' GROUP BY product_base"""

PRODUCT_COMPARISON = BASE + _PRODUCT_CMP + "SELECT * FROM product_cmp"

TOP_PRODUCTS = BASE + _PRODUCT_CMP + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sales DESC, product) AS INTEGER) AS rank,
         product, sales, prev_sales, delta, pct FROM product_cmp) WHERE rank <= 10"""

PRODUCT_EXTREMES = BASE + _PRODUCT_CMP + """
SELECT * FROM (
  SELECT 'up' AS direction,
         CAST(row_number() OVER (ORDER BY delta DESC, product) AS INTEGER) AS rank,
         product, delta, sales, prev_sales FROM product_cmp
  UNION ALL
  SELECT 'down', CAST(row_number() OVER (ORDER BY delta ASC, product) AS INTEGER),
         product, delta, sales, prev_sales FROM product_cmp) WHERE rank <= 5"""

PRODUCT_MOVERS = BASE + _PRODUCT_CMP + """,
ext AS (
  SELECT product FROM (SELECT product, row_number() OVER (ORDER BY delta DESC, product) AS r FROM product_cmp) WHERE r <= 5
  UNION
  SELECT product FROM (SELECT product, row_number() OVER (ORDER BY delta ASC, product) AS r FROM product_cmp) WHERE r <= 5)
SELECT CAST(row_number() OVER (ORDER BY delta, product) AS INTEGER) AS position,
       product, delta, sales, prev_sales
FROM product_cmp WHERE product IN (SELECT product FROM ext)"""

PRODUCT_TABLE = BASE + _PRODUCT_CMP + f"""
SELECT CAST(row_number() OVER (ORDER BY sales DESC, product) AS INTEGER) AS position,
       product, {fmt_int('sales')} AS sales_text, {fmt_int('prev_sales')} AS prev_sales_text,
       {fmt_int('delta')} AS delta_text,
       replace(replace(replace(format('{{:,.1f}}', pct), ',', '#'), '.', ','), '#', '.') || '%'
         AS pct_text
FROM product_cmp"""

_ALL_WEEKS = """,
nxt AS (SELECT week_start, lead(week_start) OVER (ORDER BY week_start) AS next_week_start FROM catalog),
"""

PRODUCT_COMPARISON_ALL_WEEKS = BASE + _ALL_WEEKS + """
t AS (SELECT week_start, product_base AS product, sum(amount) AS s FROM filtered
      WHERE product_base <> '' GROUP BY week_start, product_base),
m AS (SELECT nxt.next_week_start AS week_start, product, s FROM t JOIN nxt USING (week_start)
      WHERE nxt.next_week_start IS NOT NULL),
j AS (SELECT coalesce(t.week_start, m.week_start) AS week_start, coalesce(t.product, m.product) AS product,
             CAST(coalesce(t.s, 0) AS DECIMAL(30,4)) AS sales,
             CAST(coalesce(m.s, 0) AS DECIMAL(30,4)) AS prev_sales
      FROM t FULL JOIN m ON t.week_start = m.week_start AND t.product = m.product)
SELECT c.week_label, product, sales, prev_sales, CAST(sales - prev_sales AS DECIMAL(31,4)) AS delta,
       """ + pct("sales", "prev_sales") + """ AS pct
FROM j JOIN catalog c USING (week_start)"""

TOP_PRODUCTS_ALL_WEEKS = f"""
SELECT week_label, rank, product, sales, prev_sales, delta, pct FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_label ORDER BY sales DESC,
                 product) AS INTEGER) AS rank
  FROM ({PRODUCT_COMPARISON_ALL_WEEKS})) WHERE rank <= 10"""

DEFAULT_PRIORITY_PRODUCTS = BASE + """
SELECT product, position, CAST(row_number() OVER (ORDER BY position) AS INTEGER) AS rank
FROM (SELECT product, min(position) AS position FROM priority_products
      WHERE product IN (SELECT product_base FROM ledger WHERE product_base <> '')
      GROUP BY product)"""

PRIORITY_PIVOT = BASE + """,
chosen_products AS (
  SELECT DISTINCT product FROM priority_products
  WHERE product IN (SELECT product_base FROM ledger WHERE product_base <> '')),
kept AS (SELECT * FROM filtered WHERE product_base IN (SELECT product FROM chosen_products)),
w AS (SELECT DISTINCT week_label, week_start FROM kept),
p AS (SELECT DISTINCT product_base AS product FROM kept),
s AS (SELECT week_start, product_base AS product, sum(amount) AS sales FROM kept
      GROUP BY week_start, product_base)
SELECT w.week_label, w.week_start, p.product, CAST(coalesce(s.sales, 0) AS DECIMAL(30,4)) AS sales
FROM w CROSS JOIN p LEFT JOIN s ON s.week_start = w.week_start AND s.product = p.product"""

# Customers -----------------------------------------------------------------

_FIRST_NAMES = """,
first_names AS (
  SELECT customer_key, arg_min(customer, (delivery_date, customer)) AS customer
  FROM filtered GROUP BY customer_key)
"""

_CUSTOMER_CMP = _FIRST_NAMES + """,
cc AS (SELECT customer_key, sum(amount) AS s FROM cur_rows GROUP BY customer_key),
cp AS (SELECT customer_key, sum(amount) AS s FROM prev_rows GROUP BY customer_key),
customer_cmp AS (
  SELECT j.customer_key, coalesce(f.customer, j.customer_key) AS customer, sales, prev_sales,
         CAST(sales - prev_sales AS DECIMAL(31,4)) AS delta
  FROM (SELECT coalesce(cc.customer_key, cp.customer_key) AS customer_key,
               CAST(coalesce(cc.s, 0) AS DECIMAL(30,4)) AS sales,
               CAST(coalesce(cp.s, 0) AS DECIMAL(30,4)) AS prev_sales
        FROM cc FULL JOIN cp ON cc.customer_key = cp.customer_key) j
  LEFT JOIN first_names f ON f.customer_key = j.customer_key)
"""

CUSTOMER_TOTALS = BASE + """
SELECT customer_key, CAST(sum(amount) AS DECIMAL(30,4)) AS sales FROM cur_rows GROUP BY customer_key"""

CUSTOMER_FIRST_NAME = BASE + _FIRST_NAMES + "SELECT * FROM first_names"

CUSTOMER_COMPARISON = BASE + _CUSTOMER_CMP + "SELECT * FROM customer_cmp"

CUSTOMER_RECENT_NAME_COMPARISON = BASE + _CUSTOMER_CMP + """,
cur_names AS (SELECT customer_key, arg_min(customer, (delivery_date, customer)) AS n
              FROM cur_rows GROUP BY customer_key),
prev_names AS (SELECT customer_key, arg_min(customer, (delivery_date, customer)) AS n
               FROM prev_rows GROUP BY customer_key)
SELECT c.customer_key, coalesce(a.n, b.n, c.customer_key) AS customer, sales, prev_sales, delta
FROM customer_cmp c LEFT JOIN cur_names a USING (customer_key)
LEFT JOIN prev_names b USING (customer_key)"""

CUSTOMER_SPELLING_TOTALS = BASE + """
SELECT customer_key, customer, sales,
       CAST(row_number() OVER (ORDER BY sales DESC, customer_key,
                               customer) AS INTEGER) AS position
FROM (SELECT customer_key, customer, CAST(sum(amount) AS DECIMAL(30,4)) AS sales
      FROM cur_rows GROUP BY customer_key, customer)"""

TOP_CUSTOMERS = BASE + _CUSTOMER_CMP + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sales DESC, customer_key) AS INTEGER) AS rank,
         customer_key, customer, sales, prev_sales, delta FROM customer_cmp) WHERE rank <= 10"""

CUSTOMER_GAINERS = BASE + _CUSTOMER_CMP + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY delta DESC, customer_key) AS INTEGER) AS rank,
         customer_key, customer, sales, prev_sales, delta FROM customer_cmp WHERE delta > 0)
WHERE rank <= 10"""

CUSTOMER_DECLINERS = BASE + _CUSTOMER_CMP + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY delta ASC, customer_key) AS INTEGER) AS rank,
         customer_key, customer, sales, prev_sales, delta FROM customer_cmp WHERE delta < 0)
WHERE rank <= 10"""

CUSTOMER_TABLE = BASE + _CUSTOMER_CMP + f"""
SELECT CAST(row_number() OVER (ORDER BY sales DESC, customer_key) AS INTEGER) AS position,
       customer_key, customer, {fmt_int('sales')} AS sales_text,
       {fmt_int('prev_sales')} AS prev_sales_text, {fmt_int('delta')} AS delta_text
FROM customer_cmp"""

CUSTOMER_COMPARISON_ALL_WEEKS = BASE + _FIRST_NAMES + _ALL_WEEKS + """
t AS (SELECT week_start, customer_key, sum(amount) AS s FROM filtered GROUP BY week_start, customer_key),
m AS (SELECT nxt.next_week_start AS week_start, customer_key, s FROM t JOIN nxt USING (week_start)
      WHERE nxt.next_week_start IS NOT NULL),
j AS (SELECT coalesce(t.week_start, m.week_start) AS week_start,
             coalesce(t.customer_key, m.customer_key) AS customer_key,
             CAST(coalesce(t.s, 0) AS DECIMAL(30,4)) AS sales,
             CAST(coalesce(m.s, 0) AS DECIMAL(30,4)) AS prev_sales
      FROM t FULL JOIN m ON t.week_start = m.week_start AND t.customer_key = m.customer_key)
SELECT c.week_label, j.customer_key, coalesce(f.customer, j.customer_key) AS customer,
       sales, prev_sales, CAST(sales - prev_sales AS DECIMAL(31,4)) AS delta
FROM j JOIN catalog c USING (week_start) LEFT JOIN first_names f ON f.customer_key = j.customer_key"""

TOP_CUSTOMERS_ALL_WEEKS = f"""
SELECT week_label, rank, customer_key, customer, sales, prev_sales, delta FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_label ORDER BY sales DESC,
                 customer_key) AS INTEGER) AS rank
  FROM ({CUSTOMER_COMPARISON_ALL_WEEKS})) WHERE rank <= 10"""

CUSTOMER_MOVERS_ALL_WEEKS = f"""
SELECT week_label, direction, rank, customer_key, customer, sales, prev_sales, delta FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_label, direction
                 ORDER BY CASE WHEN direction = 'gain' THEN -delta ELSE delta END,
                          customer_key) AS INTEGER) AS rank
  FROM (SELECT *, CASE WHEN delta > 0 THEN 'gain' ELSE 'loss' END AS direction
        FROM ({CUSTOMER_COMPARISON_ALL_WEEKS}) WHERE delta <> 0)) WHERE rank <= 10"""

# Sellers -------------------------------------------------------------------

SELLER_SCORECARD = BASE + """
SELECT seller, sales, customers, movements,
       CAST(row_number() OVER (ORDER BY sales DESC, seller) AS INTEGER) AS position
FROM (SELECT seller, CAST(sum(amount) AS DECIMAL(30,4)) AS sales,
             count(DISTINCT customer_key) AS customers, count(*) AS movements
      FROM cur_rows GROUP BY seller)"""

SELLER_SCORECARD_ALL_WEEKS = BASE + """
SELECT week_label, seller, sales, customers, movements,
       CAST(row_number() OVER (PARTITION BY week_label ORDER BY sales DESC, seller)
            AS INTEGER) AS position
FROM (SELECT week_label, seller, CAST(sum(amount) AS DECIMAL(30,4)) AS sales,
             count(DISTINCT customer_key) AS customers, count(*) AS movements
      FROM filtered GROUP BY week_label, seller)"""

SELLER_RANKINGS = f"""
WITH card AS ({SELLER_SCORECARD}),
long AS (SELECT 'sales' AS ranking, seller, sales AS value FROM card
         UNION ALL SELECT 'customers', seller, CAST(customers AS DECIMAL(30,4)) FROM card)
SELECT ranking, CAST(row_number() OVER (PARTITION BY ranking ORDER BY value, seller)
                     AS INTEGER) AS position,
       seller, value, {fmt_int('value')} AS label
FROM long"""

# Per week and report table: its rows and their sales.
WEEKLY_REPORT_ARCHIVE = f"""
WITH products AS ({PRODUCT_COMPARISON_ALL_WEEKS}),
movers AS (
  SELECT * FROM products QUALIFY
    row_number() OVER (PARTITION BY week_label ORDER BY delta DESC, product) <= 5
    OR row_number() OVER (PARTITION BY week_label ORDER BY delta, product) <= 5),
customer_movers AS ({CUSTOMER_MOVERS_ALL_WEEKS}),
card AS ({SELLER_SCORECARD_ALL_WEEKS}),
kpis AS ({KPI_WEEK_OVER_WEEK}),
tables AS (
  SELECT week_label, 'kpi_week_over_week' AS table_name, sales FROM kpis
  UNION ALL SELECT week_label, 'product_comparison', sales FROM products
  UNION ALL SELECT week_label, 'top_products', sales FROM ({TOP_PRODUCTS_ALL_WEEKS})
  UNION ALL SELECT week_label, 'product_movers', sales FROM movers
  UNION ALL SELECT week_label, 'customer_comparison', sales FROM ({CUSTOMER_COMPARISON_ALL_WEEKS})
  UNION ALL SELECT week_label, 'top_customers', sales FROM ({TOP_CUSTOMERS_ALL_WEEKS})
  UNION ALL SELECT week_label, 'customer_gainers', sales FROM customer_movers WHERE direction = 'gain'
  UNION ALL SELECT week_label, 'customer_decliners', sales FROM customer_movers WHERE direction = 'loss'
  UNION ALL SELECT week_label, 'seller_scorecard', sales FROM card
  UNION ALL SELECT week_label, 'seller_rankings', NULL FROM card, range(2)),
names AS (SELECT unnest(['kpi_week_over_week', 'product_comparison', 'top_products', 'product_movers',
                         'customer_comparison', 'top_customers', 'customer_gainers', 'customer_decliners',
                         'seller_scorecard', 'seller_rankings']) AS table_name)
SELECT k.week_label, k.week_start, n.table_name, count(t.table_name) AS rows,
       CASE WHEN n.table_name <> 'seller_rankings'
            THEN CAST(coalesce(sum(t.sales), 0) AS DECIMAL(30,4)) END AS sales
FROM kpis k CROSS JOIN names n
LEFT JOIN tables t ON t.week_label = k.week_label AND t.table_name = n.table_name
GROUP BY k.week_label, k.week_start, n.table_name"""

# Invoice collector -------------------------------------------------------------

SCAN_WORKLIST = f"""
SELECT file_name,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY pos) - 1 AS BIGINT) AS seq,
       line AS invoice_no
FROM (
  SELECT file_name, pos, {strip('raw')} AS line
  FROM (
    SELECT file_name,
           unnest(regexp_split_to_array(content, '\\r\\n|\\r|\\n')) AS raw,
           generate_subscripts(regexp_split_to_array(content, '\\r\\n|\\r|\\n'), 1) AS pos
    FROM worklist_files))
WHERE line <> ''"""


def _decode(c: str) -> str:
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
                         ("&#39;", "''"), ("&amp;", "&")):
        c = f"replace({c}, '{entity}', '{char}')"
    return c


def _html_text(c: str) -> str:
    tags = f"regexp_replace({c}, '<[^>]*>', ' ', 'g')"
    return f"trim(regexp_replace({_decode(tags)}, '{WS}+', ' ', 'g'))"


_HREF = r"""(?is)\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""".replace("'", "''")
_TAG = "regexp_extract(row_html, '(?is)<a\\b[^>]*>', 0)"


def _href(group: int) -> str:
    return f"nullif(regexp_extract({_TAG}, '{_HREF}', {group}), '')"


REGISTER_ROWS = f"""
SELECT page_id, CAST(pos - 1 AS INTEGER) AS row_pos,
       CASE WHEN regexp_matches(row_html, '(?is)<td\\b')
            THEN {_html_text("regexp_extract(row_html, '(?is)<td\\b[^>]*>(.*?)(?:</td>|<td\\b|$)', 1)")}
       END AS invoice_no,
       {_html_text('row_html')} AS row_text,
       CASE WHEN regexp_matches({_TAG}, '{_HREF}')
            THEN {_decode(f"coalesce({_href(1)}, {_href(2)}, {_href(3)}, '')")}
       END AS url
FROM (
  SELECT page_id,
         unnest(regexp_extract_all(html, '(?is)<tr\\b[^>]*>(.*?)</tr>', 1)) AS row_html,
         generate_subscripts(regexp_extract_all(html, '(?is)<tr\\b[^>]*>(.*?)</tr>', 1), 1) AS pos
  FROM register_pages)"""

URL_FILE_NAMES = f"""
WITH urls AS (SELECT DISTINCT url FROM ({REGISTER_ROWS}) WHERE url IS NOT NULL),
named AS (
  SELECT url, {strip("split_part(regexp_extract(url, '[^/]*$', 0), '?', 1)")} AS n FROM urls)
SELECT url, CASE WHEN lower(n) LIKE '%.pdf' THEN n ELSE n || '.pdf' END AS url_file_name
FROM named"""

_COLLECTOR = f"""
WITH entries AS ({SCAN_WORKLIST}),
reg AS ({REGISTER_ROWS}),
first_rows AS (
  SELECT invoice_no,
         arg_min(struct_pack(page_id := page_id, row_pos := row_pos, url := url),
                 (page_id, row_pos)) AS m
  FROM reg WHERE invoice_no IS NOT NULL GROUP BY invoice_no),
lookup AS (
  SELECT e.file_name, e.seq, e.invoice_no, f.m IS NOT NULL AS found,
         f.m.page_id AS page_id, f.m.row_pos AS row_pos, f.m.url AS url
  FROM entries e LEFT JOIN first_rows f ON f.invoice_no = e.invoice_no),
checks AS (
  SELECT l.file_name, l.seq, l.invoice_no,
         CASE WHEN NOT l.found THEN 'not_found'
              WHEN l.url IS NULL OR NOT contains(lower(l.url), '.pdf') THEN 'not_pdf_url'
              WHEN d.url IS NULL THEN 'no_document'
              WHEN NOT (d.http_status BETWEEN 200 AND 299) THEN 'bad_status' END AS error
  FROM lookup l LEFT JOIN invoice_documents d ON d.url = l.url)
"""

INVOICE_LOOKUP = _COLLECTOR + "SELECT * FROM lookup"

INVOICE_LOOKUP_CONTAINS = _COLLECTOR + """,
hits AS (
  SELECT e.invoice_no,
         arg_min(struct_pack(page_id := r.page_id, row_pos := r.row_pos,
                             matched_no := r.invoice_no, url := r.url),
                 (r.page_id, r.row_pos)) AS m
  FROM (SELECT DISTINCT invoice_no FROM entries) e
  JOIN reg r ON contains(r.row_text, e.invoice_no)
  GROUP BY e.invoice_no)
SELECT e.file_name, e.seq, e.invoice_no, h.m IS NOT NULL AS found, h.m.page_id AS page_id,
       h.m.row_pos AS row_pos, h.m.matched_no AS matched_no, h.m.url AS url
FROM entries e LEFT JOIN hits h ON h.invoice_no = e.invoice_no"""

ATTACH_DOCUMENT = _COLLECTOR + """
SELECT l.file_name, l.seq, l.url, d.url IS NOT NULL AS has_document, d.http_status,
       CAST(octet_length(d.content) AS BIGINT) AS n_bytes
FROM lookup l LEFT JOIN invoice_documents d ON d.url = l.url
WHERE l.url IS NOT NULL"""

DOCUMENT_CHECKS = _COLLECTOR + """
SELECT file_name, seq, invoice_no, error IS NULL AS ok, error FROM checks"""

RUN_SUMMARY = _COLLECTOR + """
SELECT 'ok' AS status, count(*) FILTER (WHERE error IS NULL) AS n FROM checks
UNION ALL
SELECT 'failed', count(*) FILTER (WHERE error IS NOT NULL) FROM checks"""

FAILURE_REASONS = _COLLECTOR + """
SELECT e.error, count(c.error) AS n
FROM (VALUES ('not_found'), ('not_pdf_url'), ('no_document'), ('bad_status')) e(error)
LEFT JOIN checks c ON c.error = e.error
GROUP BY e.error"""

LEDGER_PREVIEW = BASE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY delivery_date, exported_at, customer, product, amount,
                                          seller, product_base) AS INTEGER) AS position,
         delivery_date, customer, product, product_base, amount, seller, week_label, exported_at
  FROM ledger) WHERE position <= 10"""

_BODY = "CASE WHEN octet_length(content) > 0 THEN try(decode(content)) END"

SCAN_DOCUMENTS = f"""
SELECT url, http_status, CAST(coalesce(octet_length(content), 0) AS BIGINT) AS n_bytes,
       body IS NOT NULL AS is_text,
       CASE WHEN body IS NOT NULL
            THEN CAST(strlen(body) - strlen(replace(body, chr(12), '')) + 1 AS INTEGER) END AS pages
FROM (SELECT url, http_status, content, {_BODY} AS body FROM invoice_documents)"""

FIRST_PAGE_TEXT = f"""
SELECT url, CASE WHEN body IS NOT NULL AND NOT regexp_matches(page, '^{WS}*$') THEN page END AS text
FROM (SELECT url, body, split_part(body, chr(12), 1) AS page
      FROM (SELECT url, {_BODY} AS body FROM invoice_documents
            WHERE http_status BETWEEN 200 AND 299))"""


def _capture(label: str) -> str:
    pattern = "(?is)" + label + WS + "+(.+?)" + WS + "+RUC[:" + WS[1:-1] + "]"
    extracted = "regexp_extract(text, '" + pattern + "', 1)"
    return "nullif(" + strip(extracted) + ", '')"


# Characters deleted from customer names in file-name slugs, as an RE2 class in SQL.
_SLUG_DROP = "'[\\\\/:*?\"<>|.,()''’]'"
_SLUG = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    "strip_accents(upper(raw_name)), " + _SLUG_DROP + ", '', 'g'), "
    "'" + WS + "+', '_', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g')"
)

EXTRACT_CUSTOMER = f"""
WITH pages AS ({FIRST_PAGE_TEXT}),
named AS (SELECT url, coalesce({_capture('Nombre o razón')}, {_capture('Nombre o razon')}) AS raw_name
          FROM pages)
SELECT url, raw_name, nullif({_SLUG}, '') AS slug FROM named"""

"""Cleaning of the raw exports, the cleaning audit and data profiles.

Each ``clean_*`` function takes the raw DataFrame and returns the cleaned
one. The text columns are trimmed of Unicode white space, numbers and dates
are parsed strictly (an unparseable value becomes null), and where an id was
exported more than once the earliest row in export order (``load_seq``)
wins. The functions stay lazy: ``annotate_*`` variants keep the reject reason
of every raw row so the audit counts come from the same expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import (
    money,
    parse_date,
    parse_number,
    quarter_label,
    round_half_even,
    trim_unicode,
    weekday_name,
)
from orderlens.operators import column_profile, first_per_key
from orderlens.plans.sqlparts import date as _d, float_round as _fr, number as _n, trim as _t

AS_OF = dt.date(2024, 1, 1)

CUSTOMER_TRIMMED = ("name", "email", "city", "state", "country",
                    "customer_segment", "gender")
PRODUCT_TRIMMED = ("product_name", "category", "sub_category", "brand")

CUSTOMER_COLUMNS = ["customer_id", "name", "email", "phone", "gender", "city",
                    "state", "country", "registration_date", "customer_segment",
                    "tenure_days"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category",
                   "brand", "price", "cost_price", "stock_quantity",
                   "profit_margin"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status",
                 "payment_method", "shipping_city", "shipping_state",
                 "order_year", "order_month", "order_quarter", "order_weekday",
                 "order_week_number"]
ITEM_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "unit_price",
                "discount_percent", "total_price"]


def _as_of(as_of: dt.date | str) -> F.Column:
    return F.lit(as_of if isinstance(as_of, dt.date)
                 else dt.date.fromisoformat(as_of))


# -- customers ---------------------------------------------------------------
def _customers_typed(raw: DataFrame, as_of) -> DataFrame:
    trimmed = {c: trim_unicode(c) for c in CUSTOMER_TRIMMED}
    trimmed["email"] = F.lower(trim_unicode("email"))
    return (raw.withColumns(trimmed)
               .withColumn("registration_date", parse_date("registration_date"))
               .withColumn("tenure_days",
                           F.datediff(_as_of(as_of), F.col("registration_date"))))


def clean_customers(raw: DataFrame, as_of=AS_OF) -> DataFrame:
    """Trimmed customers with a valid registration date and tenure in days,
    first row per customer_id."""
    typed = _customers_typed(raw, as_of).where(F.col("registration_date").isNotNull())
    return first_per_key(typed, ["customer_id"]).select(*CUSTOMER_COLUMNS)


# -- products ----------------------------------------------------------------
def clean_products(raw: DataFrame) -> DataFrame:
    """Products with numeric prices (bad ones null, rows kept), trimmed text,
    profit margin in percent, first row per product_id."""
    price, cost = parse_number("price"), parse_number("cost_price")
    typed = (raw.withColumns({c: trim_unicode(c) for c in PRODUCT_TRIMMED})
                .withColumns({"price": price, "cost_price": cost}))
    margin = F.when(F.col("price") != 0,
                    round_half_even((F.col("price") - F.col("cost_price"))
                                    / F.col("price") * 100.0, 2))
    return (first_per_key(typed, ["product_id"])
            .withColumn("profit_margin", margin)
            .select(*PRODUCT_COLUMNS))


# -- orders ------------------------------------------------------------------
def _orders_typed(raw: DataFrame) -> DataFrame:
    return raw.withColumn("order_date", parse_date("order_date"))


def add_order_calendar(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns({
        "order_year": F.year(d),
        "order_month": F.month(d),
        "order_quarter": quarter_label(d),
        "order_weekday": weekday_name(d),
        "order_week_number": F.weekofyear(d),
    })


def clean_orders(raw: DataFrame) -> DataFrame:
    """Orders with a valid date and calendar features, first row per order_id.
    Status text passes exactly as written."""
    typed = _orders_typed(raw).where(F.col("order_date").isNotNull())
    return add_order_calendar(first_per_key(typed, ["order_id"])).select(*ORDER_COLUMNS)


# -- order lines -------------------------------------------------------------
def annotate_items(raw: DataFrame) -> DataFrame:
    """Every raw line with typed values, its recomputed total, and ``_invalid`` where
    quantity or price can't be."""
    q, p, d = (parse_number(c) for c in ("quantity", "unit_price", "discount_percent"))
    typed = raw.withColumns({"quantity": q, "unit_price": p, "discount_percent": d})
    line = (F.col("quantity") * F.col("unit_price")
            * (1.0 - F.col("discount_percent") / 100.0))
    invalid = (F.col("quantity") <= 0) | (F.col("unit_price") <= 0)
    return (typed.withColumn("total_price", money(line))
                 .withColumn("_invalid", F.coalesce(invalid, F.lit(False))))


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Lines with numeric quantity, price and discount, valid quantity and
    price, and a recomputed total; identical lines all stay."""
    return (annotate_items(raw)
            .where(~F.col("_invalid") & F.col("total_price").isNotNull())
            .select(*ITEM_COLUMNS))


# -- audit and profiles ------------------------------------------------------
AUDIT_COLUMNS = ["table_name", "rows_before", "rows_after", "rows_dropped",
                 "bad_dates", "duplicate_ids", "invalid_values", "null_totals",
                 "columns_added"]


def _dedupe_audit(table: str, raw: DataFrame, key: str, valid: F.Column,
                  added: str) -> DataFrame:
    """Rows before and after, bad dates and later copies of an id, in one
    pass: rows are counted per (id, date valid), which partial aggregation
    does map-side, so even an id repeated a huge number of times reaches the
    final step as a few rows. Every valid id keeps one row; the rest of its
    valid rows are the later copies."""
    per_key = raw.groupBy(key, valid.alias("_valid")).agg(F.count(F.lit(1)).alias("_n"))
    ok = F.col("_valid")
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_before"),
        F.count_if(ok).alias("rows_after"),
        F.coalesce(F.sum(F.when(~ok, F.col("_n"))), F.lit(0)).cast("long").alias("bad_dates"),
        F.coalesce(F.sum(F.when(ok, F.col("_n") - 1)), F.lit(0)).cast("long")
        .alias("duplicate_ids"),
    ).select("table_name", "rows_before", "rows_after",
             (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"),
             "bad_dates", "duplicate_ids", F.lit(0).cast("long").alias("invalid_values"),
             F.lit(0).cast("long").alias("null_totals"), F.lit(added).alias("columns_added"))


def _items_audit(raw: DataFrame) -> DataFrame:
    items = annotate_items(raw)
    dropped_null = ~F.col("_invalid") & F.col("total_price").isNull()
    return items.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col("_invalid")).alias("invalid_values"),
        F.count_if(dropped_null).alias("null_totals"),
    ).select(F.lit("order_items").alias("table_name"), "rows_before",
             (F.col("rows_before") - F.col("invalid_values") - F.col("null_totals"))
             .alias("rows_after"),
             (F.col("invalid_values") + F.col("null_totals")).alias("rows_dropped"),
             F.lit(0).cast("long").alias("bad_dates"), F.lit(0).cast("long").alias("duplicate_ids"),
             "invalid_values", "null_totals", F.lit("").alias("columns_added"))


def cleaning_audit(raw: dict[str, DataFrame], as_of=AS_OF,
                   clean: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per raw table: rows before and after cleaning and drops per reason.

    One scan per raw table: reasons are tagged with the same expressions the
    cleaning uses, then counted. ``clean`` is accepted
    for callers that hold written clean tables; the counts do not need them.
    """
    rows = [
        _dedupe_audit("customers", raw["shop_customers"], "customer_id",
                      parse_date("registration_date").isNotNull(), "tenure_days"),
        _dedupe_audit("products", raw["shop_products"], "product_id", F.lit(True),
                      "profit_margin"),
        _dedupe_audit("orders", raw["shop_orders"], "order_id",
                      parse_date("order_date").isNotNull(),
                      "order_year,order_month,order_quarter,order_weekday,order_week_number"),
        _items_audit(raw["shop_order_items"]),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select(*AUDIT_COLUMNS)


def quality_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and column: declared type, nulls, null share, and the
    table's surplus copies of whole rows (ignoring ``load_seq``)."""
    parts = []
    for t_order, name in enumerate(("shop_customers", "shop_products",
                                    "shop_orders", "shop_order_items")):
        parts.append(column_profile(raw[name], name, ignore=("load_seq",))
                     .withColumn("_t", F.lit(t_order)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_t", "_ord").select(
        "table_name", "column_name", "data_type", "row_count", "null_count",
        "null_pct", "duplicate_rows")


def feature_stats(customers: DataFrame, products: DataFrame,
                  items: DataFrame) -> DataFrame:
    """Ranges and means of tenure, margin and line total; all-status revenue."""
    c = customers.agg(F.min("tenure_days").alias("tenure_min"),
                      F.max("tenure_days").alias("tenure_max"),
                      F.avg("tenure_days").alias("tenure_mean"))
    p = products.agg(F.min("profit_margin").alias("margin_min"),
                     F.max("profit_margin").alias("margin_max"),
                     F.avg("profit_margin").alias("margin_mean"))
    total = F.col("total_price")
    i = items.agg(F.min(total).cast("double").alias("line_total_min"),
                  F.max(total).cast("double").alias("line_total_max"),
                  (F.sum(total.cast("decimal(38,2)")).cast("double")
                   / F.count(total)).alias("line_total_mean"),
                  F.coalesce(F.sum(total.cast("decimal(38,2)")), F.lit(0))
                  .cast("double").alias("revenue_all"))
    # Three one-row aggregates.
    return c.crossJoin(F.broadcast(p)).crossJoin(F.broadcast(i))


def order_status_distribution(orders: DataFrame) -> DataFrame:
    """Orders per exact status text with its share (1 place, half to even)."""
    counts = (orders.where(F.col("status").isNotNull())
                    .groupBy("status").agg(F.count(F.lit(1)).alias("order_count")))
    from orderlens.operators import share_of_total
    return share_of_total(counts, "order_count", "pct").withColumn(
        "pct", round_half_even("pct", 1)).orderBy(F.desc("order_count"), "status")


def orders_by_year(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("order_year").agg(F.count(F.lit(1)).alias("order_count"))
                  .orderBy("order_year"))


# -- reference SQL (DuckDB) --------------------------------------------------

# The four cleaned tables as CTEs over the raw exports; every reference
# query starts with it.
CLEAN_TABLES_SQL = f"""
WITH customers_clean AS (
  SELECT customer_id, name, email, phone, gender, city, state, country,
         registration_date, customer_segment,
         CAST(DATE '2024-01-01' - registration_date AS INTEGER) AS tenure_days
  FROM (SELECT customer_id, {_t('name')} AS name, lower({_t('email')}) AS email, phone,
               {_t('gender')} AS gender, {_t('city')} AS city, {_t('state')} AS state,
               {_t('country')} AS country, {_d('registration_date')} AS registration_date,
               {_t('customer_segment')} AS customer_segment, load_seq
        FROM shop_customers)
  WHERE registration_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_seq) = 1
),
products_clean AS (
  SELECT product_id, product_name, category, sub_category, brand, price, cost_price,
         stock_quantity,
         CASE WHEN price <> 0 THEN {_fr('(price - cost_price) / price * 100')} END AS profit_margin
  FROM (SELECT product_id, {_t('product_name')} AS product_name, {_t('category')} AS category,
               {_t('sub_category')} AS sub_category, {_t('brand')} AS brand,
               {_n('price')} AS price, {_n('cost_price')} AS cost_price, stock_quantity, load_seq
        FROM shop_products)
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_seq) = 1
),
orders_clean AS (
  SELECT order_id, customer_id, order_date, status, payment_method, shipping_city,
         shipping_state, CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(month(order_date) AS INTEGER) AS order_month,
         'Q' || quarter(order_date) AS order_quarter, dayname(order_date) AS order_weekday,
         CAST(weekofyear(order_date) AS INTEGER) AS order_week_number
  FROM (SELECT order_id, customer_id, {_d('order_date')} AS order_date, status,
               payment_method, shipping_city, shipping_state, load_seq
        FROM shop_orders)
  WHERE order_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_seq) = 1
),
items_typed AS (
  SELECT item_id, order_id, product_id, {_n('quantity')} AS quantity,
         {_n('unit_price')} AS unit_price, {_n('discount_percent')} AS discount_percent
  FROM shop_order_items
),
items_priced AS (
  SELECT *, coalesce(quantity <= 0 OR unit_price <= 0, false) AS invalid,
         TRY_CAST({_fr('quantity * unit_price * (1.0 - discount_percent / 100.0)')}
                  AS DECIMAL(18,2)) AS total_price
  FROM items_typed
),
items_clean AS (
  SELECT item_id, order_id, product_id, quantity, unit_price, discount_percent, total_price
  FROM items_priced WHERE NOT invalid AND total_price IS NOT NULL
)
"""

CLEAN_CUSTOMERS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM customers_clean"
CLEAN_PRODUCTS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM products_clean"
CLEAN_ORDERS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM orders_clean"
CLEAN_ORDER_ITEMS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM items_clean"

ORDERS_BY_YEAR_SQL = CLEAN_TABLES_SQL + """
SELECT order_year, count(*) AS order_count FROM orders_clean GROUP BY order_year"""

ORDER_STATUS_DISTRIBUTION_SQL = CLEAN_TABLES_SQL + f"""
SELECT status, count(*) AS order_count,
       {_fr('count(*) * 100.0 / sum(count(*)) OVER ()', 1)} AS pct
FROM orders_clean WHERE status IS NOT NULL GROUP BY status"""

CLEANING_AUDIT_SQL = CLEAN_TABLES_SQL + f"""
, counts AS (
  SELECT (SELECT count(*) FROM shop_customers) AS c_raw,
         (SELECT count(*) FROM shop_customers WHERE {_d('registration_date')} IS NULL) AS c_bad,
         (SELECT count(*) FROM customers_clean) AS c_out,
         (SELECT count(*) FROM shop_products) AS p_raw,
         (SELECT count(*) FROM products_clean) AS p_out,
         (SELECT count(*) FROM shop_orders) AS o_raw,
         (SELECT count(*) FROM shop_orders WHERE {_d('order_date')} IS NULL) AS o_bad,
         (SELECT count(*) FROM orders_clean) AS o_out,
         (SELECT count(*) FROM shop_order_items) AS i_raw,
         (SELECT count(*) FROM items_clean) AS i_out,
         (SELECT count(*) FROM items_priced WHERE invalid) AS i_invalid,
         (SELECT count(*) FROM items_priced WHERE NOT invalid AND total_price IS NULL) AS i_null)
SELECT 'customers' AS table_name, c_raw AS rows_before, c_out AS rows_after,
       c_raw - c_out AS rows_dropped, c_bad AS bad_dates, c_raw - c_bad - c_out AS duplicate_ids,
       0 AS invalid_values, 0 AS null_totals, 'tenure_days' AS columns_added FROM counts
UNION ALL
SELECT 'products', p_raw, p_out, p_raw - p_out, 0, p_raw - p_out, 0, 0, 'profit_margin' FROM counts
UNION ALL
SELECT 'orders', o_raw, o_out, o_raw - o_out, o_bad, o_raw - o_bad - o_out, 0, 0,
       'order_year,order_month,order_quarter,order_weekday,order_week_number' FROM counts
UNION ALL
SELECT 'order_items', i_raw, i_out, i_raw - i_out, 0, 0, i_invalid, i_null, '' FROM counts
"""

FEATURE_STATS_SQL = CLEAN_TABLES_SQL + """
SELECT * FROM
  (SELECT min(tenure_days) AS tenure_min, max(tenure_days) AS tenure_max,
          avg(tenure_days) AS tenure_mean FROM customers_clean),
  (SELECT min(profit_margin) AS margin_min, max(profit_margin) AS margin_max,
          avg(profit_margin) AS margin_mean FROM products_clean),
  (SELECT CAST(min(total_price) AS DOUBLE) AS line_total_min,
          CAST(max(total_price) AS DOUBLE) AS line_total_max,
          CAST(sum(total_price) AS DOUBLE) / count(total_price) AS line_total_mean,
          CAST(coalesce(sum(total_price), 0) AS DOUBLE) AS revenue_all FROM items_clean)
"""


def _quality_report_sql() -> str:
    from orderlens.sources.raw import RAW_SCHEMAS
    parts = []
    for t_order, table in enumerate(("shop_customers", "shop_products", "shop_orders",
                                     "shop_order_items")):
        fields = RAW_SCHEMAS[table].fields
        compared = ", ".join(f.name for f in fields if f.name != "load_seq")
        dup = (f"(SELECT count(*) FROM {table}) - "
               f"(SELECT count(*) FROM (SELECT DISTINCT {compared} FROM {table}))")
        for i, f in enumerate(fields):
            parts.append(
                f"SELECT {t_order} AS t, {i} AS c, '{table}' AS table_name, "
                f"'{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                f"count(*) AS row_count, count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, "
                f"{_fr('count(*) FILTER (WHERE ' + f.name + ' IS NULL) * 100.0 / count(*)')} "
                f"AS null_pct, ({dup}) AS duplicate_rows FROM {table}")
    return ("SELECT table_name, column_name, data_type, row_count, null_count, null_pct, "
            "duplicate_rows FROM (" + " UNION ALL ".join(parts) + ") ORDER BY t, c")


# Per raw table and column: type, nulls and surplus whole-row copies.
QUALITY_REPORT_SQL = _quality_report_sql()

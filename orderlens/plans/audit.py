"""Accounting for rejected rows, and checks between the clean tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import parse_date, parse_number
from orderlens.plans.cleaning import CLEAN_TABLES_SQL as _W, annotate_items
from orderlens.plans.shop import Shop
from orderlens.plans.sqlparts import number as _n
from orderlens.sources import RAW_SCHEMAS

#: Raw tables whose ids are kept once: name, id, and the date that must be valid.
KEYED = (("customers", "shop_customers", "customer_id", "registration_date"),
         ("products", "shop_products", "product_id", None),
         ("orders", "shop_orders", "order_id", "order_date"))
REJECT_COLUMNS = ["table_name", "row_key", "load_seq", "reason", "raw_row"]


def _as_exported(df: DataFrame) -> F.Column:
    """All columns of a row as JSON, nulls included, which ``from_json`` reads back."""
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})


def _keyed_rejects(table: str, raw: DataFrame, key: str, date: str | None) -> DataFrame:
    """Rows with a bad date, and all but the first row of each id.

    Few ids repeat, and only their rows are looked at together. Rows that are equal
    in every column are counted, not compared, so an id sent very often
    doesn't fill one task.
    """
    good = parse_date(date).isNotNull() if date else F.lit(True)
    bad = raw.where(~good).withColumn("reason", F.lit("bad_date"))
    valid = raw.where(good)
    repeated = (valid.groupBy(F.col(key).alias("_key")).agg(F.min("load_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).drop("_n"))
    copies = valid.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = copies.join(repeated, copies[key].eqNullSafe(repeated["_key"]))
    surplus = F.col("_copies") - F.when(F.col("load_seq").eqNullSafe(F.col("_first")), 1).otherwise(0)
    later = (copies.withColumn("_copy", F.explode(F.when(surplus > 0, F.sequence(F.lit(1), surplus.cast("int")))))
             .withColumn("reason", F.lit("duplicate_id")))
    rejects = bad.unionByName(later.select(*raw.columns, "reason"))
    return rejects.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "load_seq", "reason",
                          _as_exported(raw).alias("raw_row"))


def quarantine_rejects(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw row that cleaning drops, with the first reason that applies and the
    row as exported. Clean rows and these add up to the exports."""
    lines = raw["shop_order_items"]
    checked = annotate_items(lines.withColumn("raw_row", _as_exported(lines)))
    reason = F.when(F.col("_invalid"), "invalid_value").when(F.col("total_price").isNull(), "null_total")
    items = checked.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        F.lit("order_items").alias("table_name"), F.col("item_id").cast("string").alias("row_key"),
        F.lit(None).cast("long").alias("load_seq"), "reason", "raw_row")
    parts = [_keyed_rejects(table, raw[source], key, date) for table, source, key, date in KEYED]
    return reduce(DataFrame.unionByName, [*parts, items]).select(*REJECT_COLUMNS)


def _revisions(table: str, raw: DataFrame, key: str) -> DataFrame:
    """What each later copy of a record changed. Only ids that repeat are compared."""
    repeated = raw.groupBy(F.col(key).alias("_key")).count().where(F.col("count") > 1).select("_key")
    copies = raw.join(repeated, raw[key] == repeated["_key"], "left_semi")
    in_order = Window.partitionBy(key).orderBy("load_seq")
    columns = [c for c in raw.columns if c not in (key, "load_seq")]
    before = F.lag(F.struct(*[F.col(c).cast("string").alias(c) for c in columns])).over(in_order)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_before")[c].alias("old_value"),
                               F.col(c).cast("string").alias("new_value")) for c in columns])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return (copies.withColumn("_before", before).where(F.col("_before").isNotNull())
            .select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "load_seq", F.explode(changed).alias("change"))
            .select("table_name", "row_key", "load_seq", "change.*"))


def export_revisions(raw: dict[str, DataFrame]) -> DataFrame:
    """Per later copy of a customer, product or order: each column whose value differs
    from the copy before, as exported. Cleaning keeps the first copy alone."""
    return reduce(DataFrame.unionByName, [_revisions(table, raw[source], key) for table, source, key, _ in KEYED])


def _checks(df: DataFrame, **checks: tuple[F.Column, F.Column]) -> list[DataFrame]:
    """A row for each check from one pass over ``df``: the sums of rows that are
    checked and that fail."""
    zero = F.lit(0)
    sums = df.agg(*[F.coalesce(F.sum(part), zero).cast("long").alias(f"{name}_{i}")
                    for name, parts in checks.items() for i, part in enumerate(parts)])
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(f"{name}_0").alias("checked"),
                              F.col(f"{name}_1").alias("failed")) for name in checks])
    return [sums.select(F.explode(rows).alias("row")).select("row.*")]


def cross_table_audit(shop: Shop) -> DataFrame:
    """Six checks of the clean tables against each other, the catalogue's prices and
    the stored line totals: rows checked and rows that fail.

    Lines and orders are counted per id before they meet the table that should
    hold the id, so a product or buyer with a large share of rows is one row there.
    """
    n, one = F.col("n"), F.lit(1)
    fails = lambda condition, count=n: F.when(condition, count).otherwise(0)
    per_order = shop.items.groupBy("order_id").agg(F.count(one).alias("n"))
    orders = shop.orders.select("order_id", F.lit(True).alias("known"))
    placed = per_order.join(orders, "order_id", "full")
    per_price = shop.items.groupBy("product_id", "unit_price").agg(F.count(one).alias("n"))
    priced = per_price.join(shop.products.select("product_id", "price", F.lit(True).alias("known")), "product_id", "left")
    per_buyer = shop.orders.groupBy("customer_id").agg(F.count(one).alias("n"))
    bought = per_buyer.join(shop.customers.select("customer_id", F.lit(True).alias("known")), "customer_id", "left")
    raw = shop.raw["shop_order_items"]
    stored = annotate_items(raw.withColumn("stored", parse_number("total_price"))).where(
        ~F.col("_invalid") & F.col("total_price").isNotNull())
    differs = F.col("stored").isNull() | (F.col("stored") != F.col("total_price").cast("double"))
    has_price = F.col("price").isNotNull()
    parts = [
        *_checks(placed, line_without_order=(n, fails(F.col("known").isNull())),
                 order_without_lines=(fails(F.col("known"), one), fails(F.col("known") & n.isNull(), one))),
        *_checks(priced, line_without_product=(n, fails(F.col("known").isNull())),
                 price_off_catalogue=(fails(has_price), fails(has_price & ~F.col("unit_price").eqNullSafe(F.col("price"))))),
        *_checks(bought, order_without_customer=(n, fails(F.col("known").isNull()))),
        *_checks(stored, stored_total_differs=(one, fails(differs, one)))]
    return reduce(DataFrame.unionByName, parts)


# -- reference SQL (DuckDB) --------------------------------------------------

CROSS_TABLE_AUDIT_SQL = _W + f"""
, stored AS (
  SELECT r.total_price AS text, {_n('r.total_price')} AS stored,
         TRY_CAST(round_even({_n('r.quantity')} * {_n('r.unit_price')}
                  * (1.0 - {_n('r.discount_percent')} / 100.0) * 100.0, 0) / 100.0 AS DECIMAL(18,2)) AS total,
         coalesce({_n('r.quantity')} <= 0 OR {_n('r.unit_price')} <= 0, false) AS invalid
  FROM shop_order_items r)
, lines AS (
  SELECT i.*, p.product_id IS NULL AS no_product, p.price, o.order_id IS NULL AS no_order
  FROM items_clean i LEFT JOIN products_clean p ON p.product_id = i.product_id
       LEFT JOIN orders_clean o ON o.order_id = i.order_id)
SELECT 'line_without_order' AS check_name, count(*) AS checked, count(*) FILTER (no_order) AS failed FROM lines
UNION ALL SELECT 'line_without_product', count(*), count(*) FILTER (no_product) FROM lines
UNION ALL SELECT 'price_off_catalogue', count(*), count(*) FILTER (unit_price <> price) FROM lines WHERE price IS NOT NULL
UNION ALL SELECT 'stored_total_differs', count(*), count(*) FILTER (stored IS NULL OR stored <> total::DOUBLE)
          FROM stored WHERE NOT invalid AND total IS NOT NULL
UNION ALL SELECT 'order_without_customer', count(*), count(*) FILTER (
            customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers_clean)) FROM orders_clean
UNION ALL SELECT 'order_without_lines', count(*), count(*) FILTER (
            order_id NOT IN (SELECT order_id FROM items_clean)) FROM orders_clean"""



def _revisions_sql() -> str:
    parts = []
    for table, source, key, _ in KEYED:
        for c in RAW_SCHEMAS[source].fieldNames():
            if c not in (key, "load_seq"):
                before = f"lag({c}) OVER (PARTITION BY {key} ORDER BY load_seq)"
                parts.append(f"SELECT '{table}' AS table_name, {key} AS row_key, load_seq, '{c}' AS column_name, "
                             f"{before}::VARCHAR AS old_value, {c}::VARCHAR AS new_value FROM {source} "
                             f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY load_seq) > 1 "
                             f"AND {before} IS DISTINCT FROM {c}")
    return " UNION ALL ".join(parts)


# Per later copy of a record, the columns that changed.
EXPORT_REVISIONS_SQL = _revisions_sql()

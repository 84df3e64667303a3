"""The line-grain sales fact: each cleaned line widened with its order,
calendar, product and customer attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

FACT_ORDER_COLS = ["customer_id", "order_date", "status", "payment_method",
                   "order_year", "order_month", "order_quarter", "order_weekday",
                   "order_week_number", "shipping_state"]
FACT_PRODUCT_COLS = ["product_name", "category", "sub_category", "brand",
                     "profit_margin"]
FACT_CUSTOMER_COLS = ["customer_segment", "gender", "state", "tenure_days"]
LINE_COLS = ["item_id", "order_id", "product_id", "quantity", "unit_price",
             "discount_percent", "total_price"]
FACT_COLUMNS = LINE_COLS + FACT_ORDER_COLS + FACT_PRODUCT_COLS + FACT_CUSTOMER_COLS


def build_sales_fact(items: DataFrame, orders: DataFrame, products: DataFrame,
                     customers: DataFrame) -> DataFrame:
    """Three left joins from the lines, so no line is lost.

    Lines meet orders on order_id (both large: sort-merge join on the key
    the order dedupe already partitioned by), then products (small: adaptive
    execution broadcasts it from its measured size), then customers on the
    order's customer_id; a buyer with a large share of all orders makes a
    skewed partition that adaptive skew-join handling splits.
    """
    return (items.select(*LINE_COLS)
            .join(orders.select("order_id", *FACT_ORDER_COLS), "order_id", "left")
            .join(products.select("product_id", *FACT_PRODUCT_COLS), "product_id", "left")
            .join(customers.select("customer_id", *FACT_CUSTOMER_COLS), "customer_id", "left")
            .select(*FACT_COLUMNS))

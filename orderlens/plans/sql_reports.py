"""The exploratory reports as SQL text that a user can replace.

Each report is a file in the folder ``reports`` of this package, in Spark SQL
over the clean tables. A text given instead must return the columns that the
listing shows: a label, a number of orders and, for most, an amount.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import money_label
from orderlens.sources import run_sql

FOLDER = Path(__file__).parent.parent / "reports"
# Per report: its label, number of orders and amount, and what it is sorted by.
LISTED = {
    "top_customers_brief": ("customer_id", "orders", "total_spend", "amount"),
    "category_revenue_brief": ("category", "total_orders", "total_revenue", "amount"),
    "monthly_order_value_in_years": ("year_month", "total_orders", "avg_order_value", "label"),
    "payment_method_brief": ("payment_method", "total_orders", None, "order_count"),
}


def report_text(name: str) -> str:
    """The SQL text of a report as shipped."""
    return (FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def run_sql_reports(spark: SparkSession, tables: dict[str, DataFrame],
                    texts: dict[str, str] | None = None) -> DataFrame:
    """Run every report over ``tables`` and list its rows with rupee labels;
    ``texts`` replaces the SQL of some reports."""
    parts = []
    for name, (label, orders, amount, order) in LISTED.items():
        rows = run_sql(spark, (texts or {}).get(name) or report_text(name), tables)
        rows = rows.select(F.lit(name).alias("report"), F.col(label).cast("string").alias("label"),
                           F.col(orders).cast("long").alias("order_count"),
                           (F.col(amount) if amount else F.lit(None)).cast("double").alias("amount"))
        # A report has as many rows as there are categories, months or methods.
        by = [] if order == "label" else [F.desc_nulls_last(order)]
        within = Window.partitionBy("report").orderBy(*by, F.asc_nulls_last("label"))
        parts.append(rows.withColumn("row_no", F.row_number().over(within)))
    return reduce(DataFrame.unionByName, parts).select(
        "report", "row_no", "label", "order_count", money_label("amount").alias("money"))

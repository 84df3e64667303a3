"""orderlens: retail order analytics on Spark.

Cleans raw shop exports (customers, products, orders, order lines, status
changes), scores customers by recency, frequency and spend, and builds the
reports, chart datasets and dashboard marts of a shop's analytics team, all as
lazy DataFrame plans that Spark partitions, shuffles and optimises.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

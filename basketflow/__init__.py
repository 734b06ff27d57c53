"""basketflow: retail order analytics on Spark.

Enriches order-line messages with order headers and the product catalog into a
wide fact table, answers filtered sales questions, monitors data quality,
maintains customer, product, department and time-of-week marts, forecasts daily
demand, and trains and applies a reorder model that recommends products to
every customer. Everything is expressed with DataFrames, Structured Streaming
and MLlib so that Catalyst plans the work and the cluster scales it.
"""

__version__ = "0.1.0"

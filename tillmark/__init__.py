"""E-commerce sales and advertising analytics built on PySpark.

Ingests orders and campaign results from CSV files and processes them through the raw, staging and
gold warehouse zones to produce a daily return on ad spend report and related analyses and models.
"""

__version__ = "0.1.0"

"""Predefined queries over an extract, a folder containing the input tables as Parquet files.

Each query is a function ``(spark, folder) -> DataFrame``. Queries that write tables use their own
scratch warehouse, so running one never touches production tables.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "roi",
    "orders",
    "campaigns",
    "customers",
    "categories",
    "predictions",
    "quality",
    "updates",
    "storage",
    "mockdata",
    "steps",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return a topic's queries (the public functions of its module), keyed by name."""
    module = import_module(f"{__name__}.{topic}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }

"""Synthetic documents and brute-force reference implementations for operator tests."""

import io
import random
import re
from collections.abc import Hashable, Iterable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCS_SCHEMA = "doc_id long, text string"


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), DOCS_SCHEMA)


def random_text(seed: int, n_words: int, letters: str = "abcdefghij") -> str:
    """Generate random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    conflicting_names = ["id", "node", "count", "_0", "_text", "_row", "a.b", *names]
    return df.select("*", *(lit("clutter").alias(name) for name in conflicting_names))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def reference_component_roots(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}

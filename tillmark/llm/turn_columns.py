"""Spark column expressions for classifying and counting turns during conversation repair."""

from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, left, lit, regexp_count, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillmark.llm.turn_edits import BLANK, DUPLICATE, SOUND, TRUNCATED

FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
# DDL schema of the result of :func:`tillmark.llm.turn_edits.written_turns`.
WRITTEN_TURNS = "array<struct<edit:string,number:int,state:string>>"

_CACHE_SIZE = 2_048


def initial_of(role: Column) -> Column:
    """Return the role's initial if it is ``s``, ``u`` or ``a``, otherwise ``x``."""
    initial = left(role, lit(1))
    return when(initial.isin(*"sua"), initial).otherwise("x")


def classify_text_fault(text: Column) -> Column:
    """Classify a text as complete, truncated or blank. Most texts need only a last-byte check."""
    ends_with_punctuation = text.endswith(".") | text.endswith("!") | text.endswith("?")
    is_complete = ends_with_punctuation | text.rlike(r"[.!?]\s++\z")
    return when(is_complete, SOUND).when(text.rlike(r"\S"), TRUNCATED).otherwise(BLANK)


def classify_turn_fault(text_fault: Column, is_duplicate: Column) -> Column:
    """Return a turn's fault code, in order of precedence: blank, duplicate, truncated."""
    return when(is_duplicate & (text_fault != BLANK), DUPLICATE).otherwise(text_fault)


def count_valid_transitions(initials: Column) -> Column:
    """Count the adjacent pairs in ``initials`` that are valid role transitions."""
    return regexp_count(initials, lit("[sa](?=u)|u(?=a)"))


def count_missing_turns(
    min_turn: Column, max_turn: Column, n_distinct: Column
) -> Column:
    """Count missing turn numbers. Return 0 if no turns are numbered, or null on long overflow."""
    return coalesce(
        max_turn.cast("decimal(20)") - min_turn + 1 - n_distinct, lit(0)
    ).try_cast("long")


def role_for_state(state: Column) -> Column:
    """Return the role of an inserted or reassigned turn, given the resulting ``state``."""
    return when(state == "u", "user").otherwise("assistant")


def make_cached_udf(func: Callable, ddl: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF with a per-batch LRU cache, as conversation patterns repeat."""
    arrow_type = to_arrow_type(DataType.fromDDL(ddl))

    @arrow_udf(ddl)
    def apply(*columns: pa.Array) -> pa.Array:
        cached_func = lru_cache(_CACHE_SIZE)(func)
        return pa.array(
            map(cached_func, *(values.to_pylist() for values in columns)), arrow_type
        )

    return apply

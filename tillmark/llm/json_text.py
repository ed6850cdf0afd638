"""Validation of untrusted JSON text, using built-in functions that never fail the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    concat,
    exists,
    greatest,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

# Common parsers can fail beyond these limits, as would downstream readers of the formatted chats.
MAX_BYTES, MAX_DEPTH = 16 << 20, 256
REJECTION_REASONS = OVERSIZED, TOO_DEEP, MALFORMED, OVERFLOWING = (
    "oversized",
    "too_deep",
    "malformed",
    "overflowing",
)

_STRING = r'"(?:[^"\\]++|\\.)*+"?'
_NUMBER = r"-?[0-9][-+.0-9eE]*+"
# A number can only overflow a double if it has an exponent or at least 309 digits.
_MAY_OVERFLOW = r"[0-9](?:[eE]|[0-9]{308})"


def refusal(text: Column) -> Column:
    """Return why ``text`` cannot be losslessly converted to canonical JSON, or null if it can."""
    stripped_text = regexp_replace(text, _STRING, "")
    numbers = regexp_extract_all(stripped_text, lit(_NUMBER), 0)
    has_overflow = exists(
        numbers, lambda number: F.abs(number.try_cast("double")) == float("inf")
    )
    may_exceed_depth = regexp_count(text, lit(r"[\[{]")) > MAX_DEPTH
    # The parser stops after the first value. Wrap the text in an array to detect trailing content.
    wrapped = try_parse_json(concat(lit("["), text, lit(",0]")))
    is_single_value = array_size(
        try_variant_get(wrapped, "$", "array<variant>")
    ).eqNullSafe(2)
    is_single_value &= to_json(try_variant_get(wrapped, "$[1]", "variant")).eqNullSafe(
        "0"
    )
    return (
        when(octet_length(text) > MAX_BYTES, OVERSIZED)
        .when(
            may_exceed_depth & (_max_nesting_depth(stripped_text) > MAX_DEPTH), TOO_DEEP
        )
        .when(~is_single_value, MALFORMED)
        .when(text.rlike(_MAY_OVERFLOW) & has_overflow, OVERFLOWING)
    )


def _max_nesting_depth(stripped_text: Column) -> Column:
    """Return the maximum nesting depth of JSON text whose string literals have been removed."""

    def update_depth(state: Column, bracket: Column) -> Column:
        depth = state["depth"] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return struct(
            depth.alias("depth"), greatest(depth, state["deepest"]).alias("deepest")
        )

    initial_state = struct(lit(0).alias("depth"), lit(0).alias("deepest"))
    return aggregate(
        regexp_extract_all(stripped_text, lit(r"[\[\]{}]"), 0),
        initial_state,
        update_depth,
    )["deepest"]

"""Strict CSV parsing for landing files.

Spark's CSV reader is permissive: it accepts stray quotes, spaces around numbers and Java numeric
suffixes, and it validates only the columns a query reads. Loads must reject such records and
audits must report the reason, so lines are validated against the grammar below.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

# A field either contains no quotes or is fully quoted, with inner quotes escaped by doubling.
# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# Fast path for files that quote every field: most of those quotes are redundant and can be removed.
_PLAIN_FIELD = r'(?:"[^",]*+"|[^",]*+)'
_PLAIN_RECORD = rf"\A{_PLAIN_FIELD}(?:,{_PLAIN_FIELD})*+\z"
_NUMBER_PATTERNS = {
    DoubleType(): r"\A(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|NaN)\z",
    LongType(): r"\A[+-]?+[0-9]++\z",
}


def split_fields(line: Column) -> Column:
    """Split a line into fields, which may still be quoted. Return null for invalid quoting."""
    matches = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return (
        when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_PLAIN_RECORD), split(replace(line, lit('"')), ","))
        .when(line.rlike(_RECORD), matches)
    )


def unquote_field(field: Column) -> Column:
    """Unquote a field from :func:`split_fields`. Empty fields, quoted or not, become null."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )


def try_cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it fails strict validation."""
    if data_type == StringType():
        return text
    return when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))

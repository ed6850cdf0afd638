"""Validation and deduplication rules for the transactions table."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, when

from tillmark.functions.numbers import is_positive, nan_to_null


def has_valid_amount() -> Column:
    """Return whether the amount is positive. Refunds, zero, null and NaN are invalid."""
    return is_positive(col("amount"))


def has_valid_email() -> Column:
    """Return whether the email contains an ``@``. No other validation is applied."""
    email = col("customer_email")
    return email.isNotNull() & email.contains("@")


def is_valid_order() -> Column:
    """Return whether the row passes the checks cleaning applies to an order's latest version."""
    return has_valid_amount() & has_valid_email()


def invalid_reason() -> Column:
    """Return the first validation rule the row fails, or null if it is valid."""
    return when(~has_valid_amount(), "bad_amount").when(~has_valid_email(), "bad_email")


def _precedence() -> list[Column]:
    """Return the sort keys that rank an order's versions, in priority order. Nulls rank lowest.

    The date is compared as a string. Amount and email are only deterministic tie-breakers; the
    amount appears twice so that NaN ranks below every number and above null.
    """
    return [
        col("transaction_date"),
        nan_to_null(col("amount")).alias("comparable_amount"),
        col("amount"),
        col("customer_email"),
    ]


def version() -> Column:
    """Pack the row's values into a struct whose maximum per order is the latest version."""
    return struct(*_precedence())


def version_fields(struct_name: str) -> list[Column]:
    """Extract the transaction columns from the :func:`version` column named ``struct_name``."""
    return [
        col(f"{struct_name}.{name}")
        for name in ("customer_email", "amount", "transaction_date")
    ]


def latest_first() -> list[Column]:
    """Return sort expressions that put an order's latest version first."""
    return [column.desc_nulls_last() for column in _precedence()]

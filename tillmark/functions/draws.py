"""Deterministic pseudorandom values derived from a seed and a row's content.

``rand`` can change with partitioning and task retries. These expressions hash the row instead, so
each row gets the same values regardless of ordering or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

_FRACTION_BITS = 53


class RowRandomGenerator:
    """Generate per-row random values keyed by ``columns``, with an independent stream per salt."""

    def __init__(self, seed: int, columns: Sequence[str]):
        self._seed = seed
        # xxhash64 skips nulls, so add null flags to distinguish rows differing only in null position.
        self._identity = [isnull(name) for name in columns] + [
            col(name) for name in columns
        ]

    def bits(self, salt: str) -> Column:
        """Return 64 random bits."""
        return xxhash64(lit(f"{self._seed}:{salt}"), *self._identity)

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniformly distributed double in ``[low, high)``."""
        fraction = (
            shiftrightunsigned(self.bits(salt), 64 - _FRACTION_BITS)
            / 2.0**_FRACTION_BITS
        )
        return low + (high - low) * fraction

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return low + pmod(self.bits(salt), lit(high - low + 1))

    def money(self, salt: str, low: int, high: int) -> Column:
        """Return a random amount with two decimals between ``low`` and ``high``, inclusive."""
        return self.integer(salt, low * 100, high * 100) / 100

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Return a random element of ``options``."""
        return get(
            lit(list(options)), self.integer(salt, 0, len(options) - 1).cast("int")
        )

    def uuid(self, salt: str) -> Column:
        """Return a version 4 UUID.

        The hash is bijective for a single 64-bit value and the UUID retains all of its bits, so
        rows keyed by a single ``bigint`` never collide.
        """
        unique_hex, filler_hex = (
            lpad(lower(F.hex(self.bits(f"{salt}:{half}"))), 16, "0") for half in (1, 2)
        )
        groups = [
            unique_hex.substr(1, 8),
            unique_hex.substr(9, 4),
            concat(lit("4"), filler_hex.substr(1, 3)),
            concat(self.choice(f"{salt}:variant", "89ab"), filler_hex.substr(4, 3)),
            concat(unique_hex.substr(13, 4), filler_hex.substr(7, 8)),
        ]
        return concat_ws("-", *groups)

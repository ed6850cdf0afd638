"""Persistent edit sequences with shared prefixes and logarithmic-time comparison."""

from collections.abc import Iterable

# The rolling hash is a polynomial modulo a Mersenne prime.
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


class Prefix:
    """An immutable linked list of small integers: ``symbol`` appended to the list ``parent``.

    A search that repeatedly extends a few candidate lists stores their common prefix only once,
    and a branch is freed as soon as it is pruned.
    """

    __slots__ = ("_jumps", "depth", "hash", "parent", "symbol")

    def __init__(self, parent: "Prefix | None" = None, symbol: int = 0):
        self.parent = parent
        self.symbol = symbol
        self._jumps = [parent]
        self.depth = parent.depth + 1 if parent else 0
        self.hash = (parent.hash * _BASE + symbol + 1) % _MODULUS if parent else 0

    def extended(self, symbols: Iterable[int]) -> "Prefix":
        node = self
        for symbol in symbols:
            node = Prefix(node, symbol)
        return node

    def symbols(self) -> list[int]:
        reversed_symbols, node = [], self
        while node.parent:
            reversed_symbols.append(node.symbol)
            node = node.parent
        return reversed_symbols[::-1]

    def __lt__(self, other: "Prefix") -> bool:
        """Compare lexicographically, using the symbols after the longest common prefix."""
        depth = min(self.depth, other.depth)
        mismatch = _find_first_mismatch(
            self._ancestor_at(depth), other._ancestor_at(depth)
        )
        return mismatch[0] < mismatch[1] if mismatch else self.depth < other.depth

    def jump(self, level: int) -> "Prefix":
        """Return the ancestor ``2 ** level`` steps up. Jump pointers are cached on first use."""
        while len(self._jumps) <= level:
            self._jumps.append(self._jumps[-1].jump(len(self._jumps) - 1))
        return self._jumps[level]

    def _ancestor_at(self, depth: int) -> "Prefix":
        node = self
        while node.depth > depth:
            node = node.jump((node.depth - depth).bit_length() - 1)
        return node


def _find_first_mismatch(one: Prefix, other: Prefix) -> tuple[int, int] | None:
    """Return the first differing symbols of two equal-length lists, or None if they are equal.

    Uses binary lifting: the jump size doubles while the ancestor hashes differ, then halves. Hashes
    can collide, so both lists are then walked up to their common ancestor, which takes one step
    when there is no collision.
    """

    def ancestor_hashes_differ(level: int) -> bool:
        return one.depth >> level > 0 and one.jump(level).hash != other.jump(level).hash

    n_levels = 0
    while ancestor_hashes_differ(n_levels):
        one, other, n_levels = one.jump(n_levels), other.jump(n_levels), n_levels + 1
    for level in reversed(range(n_levels)):
        if ancestor_hashes_differ(level):
            one, other = one.jump(level), other.jump(level)

    mismatch = None
    while one is not other:
        if one.symbol != other.symbol:
            mismatch = one.symbol, other.symbol
        one, other = one.parent, other.parent
    return mismatch

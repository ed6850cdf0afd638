"""Bin packing for one pool of items: best-fit decreasing followed by swap-based local search.

The search maximizes the sum of squared bin loads, the objective from Falkenauer, "A Hybrid Grouping
Genetic Algorithm for Bin Packing" (1996). The sum increases whenever load moves to a bin that is at
least as full, so free capacity accumulates in the emptiest bins until they are empty.

Sets of lengths are stored as integer bitsets, so a single AND checks whether two bins can swap
items.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

# Stop the search after this many consecutive sweeps that do not empty a bin.
_PATIENCE = 3


def pack_best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of item indices, placing each item, longest first, in the fullest bin it fits."""
    bins, open_bins = [], []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        position = bisect_left(open_bins, (lengths[item],))
        if position < len(open_bins):
            room, bin_index = open_bins.pop(position)
        else:
            room, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(item)
        if room > lengths[item]:
            insort(open_bins, (room - lengths[item], bin_index))
    return bins


def improve_packing(
    bins: Iterable[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Apply moves and one-for-one and two-for-one swaps, and return the remaining bins.

    Each sweep visits underfull bins fullest first and fills them from the others, emptiest first.
    """
    full, underfull, stalled_sweeps = (
        [],
        [_Bin(items, lengths, capacity) for items in bins],
        0,
    )
    while stalled_sweeps < _PATIENCE:
        full += [bin_ for bin_ in underfull if not bin_.room]
        underfull = sorted(
            (bin_ for bin_ in underfull if bin_.room), key=lambda bin_: bin_.room
        )
        if not _sweep(underfull):
            break
        stalled_sweeps = (
            stalled_sweeps + 1 if all(bin_.items for bin_ in underfull) else 0
        )
        underfull = [bin_ for bin_ in underfull if bin_.items]
    return [bin_.items for bin_ in full + underfull]


class _Bin:
    """A bin of ``items``, with swap candidates ``singles`` and ``pairs`` keyed by total length."""

    def __init__(self, items: list[int], lengths: Sequence[int], capacity: int):
        self.items = []
        self._lengths = lengths
        self._capacity = capacity
        self.exchange((), items)

    def exchange(self, outgoing: Sequence[int], incoming: Sequence[int]) -> None:
        self.items = [*(item for item in self.items if item not in outgoing), *incoming]
        by_length = defaultdict(list)
        for item in self.items:
            by_length[self._lengths[item]].append(item)
        self.room = self._capacity - sum(
            length * len(items) for length, items in by_length.items()
        )
        if not self.room:
            by_length.clear()
        self.singles = {length: items[:1] for length, items in by_length.items()}
        self.pairs = {
            2 * length: items[:2] for length, items in by_length.items() if items[1:]
        }
        for (left_length, left), (right_length, right) in combinations(
            self.singles.items(), 2
        ):
            self.pairs[left_length + right_length] = left + right
        self.has_singles, self.has_pairs = _to_bitset(self.singles), _to_bitset(
            self.pairs
        )
        # A bin can receive one item in exchange for zero, one or two, or two in exchange for one.
        self.wants_singles = _larger_lengths_mask(
            1 | self.has_singles | self.has_pairs, self.room
        )
        self.wants_pairs = _larger_lengths_mask(self.has_singles, self.room)

    def best_gain_from(self, donor: "_Bin") -> tuple[Sequence[int], Sequence[int]]:
        """Return the ``(outgoing, incoming)`` items of the swap that maximizes this bin's load."""
        candidates = []
        for outgoing_by_length, incoming_by_length, donor_mask in (
            (self.pairs | self.singles | {0: []}, donor.singles, donor.has_singles),
            (self.singles, donor.pairs, donor.has_pairs),
        ):
            for out_length, items in outgoing_by_length.items():
                in_length = (
                    donor_mask & (2 << out_length + self.room) - 1
                ).bit_length() - 1
                if in_length > out_length:
                    candidates.append(
                        (in_length - out_length, items, incoming_by_length[in_length])
                    )
        return max(candidates)[1:]


def _sweep(bins: list[_Bin]) -> bool:
    """Run one pass of swaps over ``bins``, sorted fullest first. Return whether any was made."""
    swapped = False
    free_capacities = [bin_.room for bin_ in bins]
    for receiver, room in zip(bins, free_capacities):
        for donor in reversed(bins[bisect_left(free_capacities, room) :]):
            while (
                receiver.wants_singles & donor.has_singles
                or receiver.wants_pairs & donor.has_pairs
            ):
                if donor is receiver or donor.room < receiver.room:
                    break
                outgoing, incoming = receiver.best_gain_from(donor)
                receiver.exchange(outgoing, incoming)
                donor.exchange(incoming, outgoing)
                swapped = True
            if not receiver.room:
                break
    return swapped


def _to_bitset(lengths: Iterable[int]) -> int:
    return sum(1 << length for length in lengths)


def _larger_lengths_mask(lengths_mask: int, room: int) -> int:
    """Return the bitset of lengths that exceed a length in ``lengths_mask`` by 1 to ``room``."""
    mask = lengths_mask << 1 if room else 0
    covered = 1
    while covered < room:
        step = min(covered, room - covered)
        mask = mask | mask << step
        covered = covered + step
    return mask

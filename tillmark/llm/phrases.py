"""Phrase and proximity search in the posting lists of one index segment."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tillmark.llm.arrays import concat_ranges, is_run_start

_CANDIDATE_BATCH_SIZE = 1 << 19
_NO_POSITION = (1 << 32) - 1


class PostingLists:
    """Sorted word positions per term, over consecutive documents starting at ``doc_offsets``."""

    def __init__(
        self,
        terms: np.ndarray,
        positions: np.ndarray,
        offsets: np.ndarray,
        n_terms: int,
        doc_offsets: np.ndarray,
    ):
        self._borders = doc_offsets
        self._starts, self._lengths = np.zeros((2, n_terms), np.int64)
        self._starts[terms], self._lengths[terms] = offsets[:-1], np.diff(offsets)
        # Pack (term, position) into one sorted array so a single binary search covers all lists.
        keys = np.repeat(terms.astype(np.int64), np.diff(offsets)) << 32 | positions
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of ``(phrase index, start, stop)`` for phrases given as rows of terms.

        A phrase matches at each position of its first word where the remaining words follow in
        order, within the same document and with at most ``slop`` intervening words in total.
        """
        min_freqs = self._lengths[phrases].min(axis=1)
        candidates = np.flatnonzero(min_freqs)
        batch_ids = (
            np.cumsum(min_freqs[candidates] * (slop + 1)) // _CANDIDATE_BATCH_SIZE
        )
        for lo, hi in pairwise(
            [*np.flatnonzero(is_run_start(batch_ids)), len(candidates)]
        ):
            batch = candidates[lo:hi]
            phrase_idx, start = self._intersect(phrases[batch], slop)
            stop = self._follow(phrases[batch], phrase_idx, start, slop)
            document_end = self._borders[
                np.searchsorted(self._borders, start, side="right")
            ]
            is_match = (stop - start <= phrases.shape[1] + slop) & (
                stop <= document_end
            )
            yield batch[phrase_idx[is_match]], start[is_match], stop[is_match]

    def _intersect(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Align posting lists by each term's offset in the phrase and intersect, rarest first."""
        term_offsets = np.argsort(self._lengths[phrases], axis=1, kind="stable")
        terms = np.take_along_axis(phrases, term_offsets, axis=1)
        lengths = self._lengths[terms[:, 0]]
        phrase_idx = np.repeat(np.arange(len(phrases)), lengths)
        positions = (
            self._keys[concat_ranges(self._starts[terms[:, 0]], lengths)] & _NO_POSITION
        )
        start = positions - term_offsets[phrase_idx, 0]
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        phrase_idx = phrase_idx[start >= 0]
        start = start[start >= 0]
        for rank in range(1, phrases.shape[1]):
            expected = start + term_offsets[phrase_idx, rank]
            within_slop = (
                self._next(terms[phrase_idx, rank], expected) <= expected + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        return phrase_idx, start

    def _follow(
        self, phrases: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return each candidate's end position by greedily matching its words in order."""
        if not slop:
            return start + phrases.shape[1]
        pos = np.where(
            self._next(phrases[phrase_idx, 0], start) == start, start, _NO_POSITION
        )
        for term_offset in range(1, phrases.shape[1]):
            pos = self._next(
                phrases[phrase_idx, term_offset], np.minimum(pos + 1, _NO_POSITION)
            )
        return pos + 1

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the first position of each term at or after ``positions``."""
        base = terms.astype(np.int64) << 32
        next_keys = self._keys[np.searchsorted(self._keys, base | positions)]
        return np.minimum(next_keys - base, _NO_POSITION)


def sliding_windows(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sliding windows of all texts as ``(text indices, word rows)`` per window length."""
    lengths = np.diff(offsets)
    widths = np.minimum(lengths, width)
    for size in np.unique(widths[widths > 0]):
        text_indices = np.flatnonzero(widths == size)
        counts = lengths[text_indices] - size + 1
        starts = concat_ranges(offsets[text_indices], counts)
        yield np.repeat(text_indices, counts), words[starts[:, None] + np.arange(size)]


def merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans within each group, given rows of ``(group, start, stop)``."""
    if not len(spans):
        return spans
    group, start, stop = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    running_max = np.maximum.accumulate(group << 32 | stop)
    first = np.flatnonzero(
        np.append(True, (group << 32 | start)[1:] >= running_max[:-1])
    )
    return np.column_stack(
        [group[first], start[first], np.maximum.reduceat(stop, first)]
    )

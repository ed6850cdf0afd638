"""Parsing, encoding and decoding for SentencePiece BPE models.

Encoding starts from single characters. Every adjacent pair of symbols that forms a piece goes into
a priority queue, ordered by the piece's score and then from left to right. The best pair is merged
and the new pairs it forms with its neighbours are enqueued, until the queue is empty. Short words
are merged in a vectorized batch, with one array row per queue; long words use a heap.
"""

import re
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = "▁"

# Piece type and model type enum values from the SentencePiece model format.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2

_CACHED_WORDS, _LONGEST_SHORT_WORD = 300_000, 32
_INVALID_UTF8_BYTES = re.compile("[\udc80-\udcff]")


class PieceModel:
    """A BPE tokenizer with byte fallback and no text normalization, as used by language models.

    Other model types raise ``ValueError``. Token ids are packed as little-endian uint32.
    """

    def __init__(self, model_proto: bytes):
        fields = list(_fields(model_proto))
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        pieces = [(entry[1].decode(), entry.get(3, _NORMAL)) for entry in entries]
        _require_supported(trainer, normalizer, {kind for _, kind in pieces})
        ids = {piece: piece_id for piece_id, (piece, _) in enumerate(pieces)}

        self.begin = _pack_uint32(ids[trainer.get(46, b"<s>").decode()])
        self.end = _pack_uint32(ids[trainer.get(47, b"</s>").decode()])
        self._prefix = SPACE * normalizer.get(3, 1)
        self._ids = {
            piece: _pack_uint32(ids[piece]) for piece, kind in pieces if kind == _NORMAL
        }
        self._byte_ids = [_pack_uint32(ids[f"<0x{value:02X}>"]) for value in range(256)]
        self._costs = {
            piece: -struct.unpack("<f", entries[ids[piece]].get(2, bytes(4)))[0]
            for piece in self._ids
        }
        # A merge can only cross a word boundary or a line break if some piece spans one.
        spans_boundary = any(
            SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self._ids
        )
        self._words = re.compile(
            "(?s).+" if spans_boundary else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"
        )
        self._cache: dict[str, bytes] = {}
        self._agendas = _BatchMerger(
            {piece: ids[piece] for piece in self._ids}, self._costs
        )

        unk_surface = trainer.get(44, " ⁇ ".encode())
        self._surfaces = pa.array(
            [_piece_to_bytes(piece, kind, unk_surface) for piece, kind in pieces]
        )
        self._is_control = np.array([kind == _CONTROL for _, kind in pieces])
        self._has_prefix = np.array([piece.startswith(SPACE) for piece, _ in pieces])
        self._has_prefix &= bool(self._prefix)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed ids, without BOS or EOS. Invalid bytes become U+FFFD."""
        escaped = (
            self._prefix * bool(text) + decode_utf8(text).replace(" ", SPACE)
            for text in texts
        )
        words_per_text = list(map(self._words.findall, escaped))
        cache = self._cache
        uncached_words = set(chain.from_iterable(words_per_text)).difference(cache)
        cache.update(self._agendas.encode(uncached_words))
        fallback_words = uncached_words.difference(cache)
        cache.update((word, self._encode_word(word)) for word in fallback_words)
        encoded = [b"".join(map(cache.__getitem__, words)) for words in words_per_text]
        for word in fallback_words:
            del cache[word]
        if len(cache) > _CACHED_WORDS:
            cache.clear()
        return encoded

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence ``ids[offsets[i]:offsets[i + 1]]`` to text."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError("an id lies outside the vocabulary")
        piece_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._surfaces.take(ids)
        )
        texts = pc.binary_join(piece_lists, b"").to_pylist()
        non_control = np.append(np.flatnonzero(~self._is_control[ids]), len(ids))
        first = non_control[np.searchsorted(non_control, offsets[:-1])]
        has_prefix = np.append(self._has_prefix[ids], False)[first] & (
            first < offsets[1:]
        )
        return [
            decode_utf8(text[skip:]) for text, skip in zip(texts, has_prefix.tolist())
        ]

    def _encode_word(self, word: str) -> bytes:
        return b"".join(
            self._ids.get(symbol)
            or b"".join(self._byte_ids[value] for value in symbol.encode())
            for symbol in self._merge(word)
        )

    def _merge(self, word: str) -> Iterator[str]:
        """Return the symbols of ``word`` after all merges. Symbols are indexed by start offset."""
        get_cost, size = self._costs.get, len(word)
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = [
            (cost, start, start + 2)
            for start in range(size - 1)
            if (cost := get_cost(word[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != stop:
                continue
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            prev_start = prev_starts[start]
            if (
                prev_start >= 0
                and (cost := get_cost(word[prev_start:stop])) is not None
            ):
                heappush(heap, (cost, prev_start, stop))
            if stop < size and (cost := get_cost(word[start : ends[stop]])) is not None:
                heappush(heap, (cost, start, ends[stop]))
        return (word[start:stop] for start, stop in enumerate(ends) if stop)


class _BatchMerger:
    """Vectorized BPE merging. Each word has a row of candidate pieces, one per adjacent pair."""

    def __init__(self, ids: dict[str, int], costs: dict[str, float]):
        self._none = max(ids.values()) + 1
        self._costs = np.full(self._none + 1, np.inf)
        self._costs[list(ids.values())] = [costs[piece] for piece in ids]
        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._symbols = np.full(max(char_ids) + 2, self._none)
        self._symbols[list(char_ids)] = list(char_ids.values())
        pairs = sorted(
            (ids[piece[:split]] << 32 | ids[piece[split:]], piece_id)
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._pairs, self._merged = np.array([*pairs, (2**62, self._none)]).T.copy()

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield ``(word, packed ids)`` for each short word with no out-of-vocabulary characters."""
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        pending = np.empty(0, object)
        symbols = np.empty(0, np.int64)
        candidates = np.empty(0, np.int64)
        # Each merge shortens a word by one symbol, moving it into the next length's batch.
        for length in range(min(max(by_length, default=0), _LONGEST_SHORT_WORD), 0, -1):
            new_words = np.array(by_length[length], object)
            code_points = np.frombuffer(
                "".join(new_words).encode("utf-32-le"), "<u4"
            ).reshape(-1, length)
            char_ids = self._symbols.take(code_points, mode="clip")
            in_vocab = (char_ids != self._none).all(axis=1)
            char_ids = char_ids[in_vocab]
            # The last symbol of a word has no right neighbour, so pad with the sentinel.
            next_ids = np.column_stack(
                [char_ids[:, 1:], np.full(len(char_ids), self._none)]
            )
            pending = np.concatenate([pending, new_words[in_vocab]])
            symbols = np.vstack([symbols.reshape(-1, length), char_ids])
            candidates = np.vstack(
                [candidates.reshape(-1, length), self._piece_of(char_ids, next_ids)]
            )

            best = self._costs[candidates].argmin(axis=1)
            can_merge = candidates[np.arange(len(best)), best] != self._none
            finished = symbols[~can_merge].astype("<u4").view(f"V{4 * length}")
            yield from zip(pending[~can_merge], finished.ravel().tolist())
            pending = pending[can_merge]
            symbols, candidates = self._merge(
                symbols[can_merge], candidates[can_merge], best[can_merge]
            )

    def _merge(
        self, symbols: np.ndarray, candidates: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at ``pos`` in each row and update the adjacent merge candidates."""
        row = np.arange(len(pos))
        length = symbols.shape[1] - 1
        symbols[row, pos] = candidates[row, pos]
        keep_mask = np.arange(length + 1) != pos[:, None] + 1
        symbols, candidates = (
            arr[keep_mask].reshape(len(pos), length) for arr in (symbols, candidates)
        )
        for left in (np.maximum(pos - 1, 0), pos):
            is_last = left + 1 == length
            right = np.where(is_last, self._none, symbols[row, left + ~is_last])
            candidates[row, left] = self._piece_of(symbols[row, left], right)
        return symbols, candidates

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._merged[indices], self._none
        )


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD to match SentencePiece."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_UTF8_BYTES.sub("�", data.decode(errors="surrogateescape"))


def _require_supported(trainer: dict, normalizer: dict, kinds: set[int]) -> None:
    checks = {
        "is not of the merge type": trainer.get(3) != _BPE,
        "has no byte fallback": not trainer.get(35),
        "marks word ends instead of starts": trainer.get(24),
        "normalizes text": normalizer.get(2)
        or normalizer.get(4, 1)
        or not normalizer.get(5, 1),
        "has user-defined or unused pieces": kinds
        - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"the model {' and '.join(errors)}")


def _piece_to_bytes(piece: str, kind: int, unk_surface: bytes) -> bytes:
    if kind == _BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {_CONTROL: b"", _UNKNOWN: unk_surface}.get(
        kind, piece.replace(SPACE, " ").encode()
    )


def _pack_uint32(value: int) -> bytes:
    return struct.pack("<I", value)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` pairs from a serialized protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1

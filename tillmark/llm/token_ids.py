"""Compute token ids from a ``tokenizers`` file, encoding each distinct word once per batch."""

import json
import os
import string
from itertools import cycle
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillmark.llm.arrays import lengths_to_offsets, concat_ranges
from tillmark.llm.batches import pack_runs, unpack_runs
from tillmark.llm.words import split_words

_IDENTITY_BYTE_TABLE = bytes(range(256))
_TEXT_BATCH_SIZE = 4_096
# A tokenizer that preserves or merges whitespace encodes this differently whole and word by word.
_PROBE_TEXT = b" It's  a\ttest,\r\n\n12 ... of\x0b\x0cgaps "

# A plain word consists of Latin letters followed by optional punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MARKS = string.punctuation
_PLAIN_WORD = f"^[{_LETTERS}]+[[:punct:]]*$"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_MARKS.encode()))
_MAX_PLAIN_BYTES = 64
_VALIDATION_INTERVAL = 256
# Each task caches the ids of the first distinct words it sees, which include the frequent ones.
_WORD_CACHE_SIZE = 250_000
# A cell packs a token id (low 16 bits) and its merge rank with the next token (high 16 bits).
_ID = _NO_RANK = 0xFFFF


def read_tokenizer(path: str | None, default_name: str) -> str:
    """Read the tokenizer file at ``path``, defaulting to ``default_name`` in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a tokenizer, or name its folder in TOKENIZER_DIR"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Encodes full texts to the same ids as ``tokenizers``, without adding special tokens.

    Two fast paths are enabled when probe inputs show that they match the library. If the tokenizer
    drops whitespace, texts are encoded word by word. If it also lowercases and uses byte-level BPE,
    plain words use vectorised merging, and a sample of each batch is validated against the library.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task, but the library would use every core by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        text_ids, *word_ids = self._by_library(
            pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()])
        ).to_pylist()
        self._by_word = text_ids == b"".join(word_ids)
        self._merges = (
            _Merges.of(json.loads(tokenizer_json)["model"]) if self._by_word else None
        )
        suffixes = cycle(["", *_MARKS, _MARKS])
        probe_words = pa.array(
            [
                f"{letter}in{letter}{suffix}".encode()
                for letter, suffix in zip(_LETTERS, suffixes)
            ]
        )
        if self._merges and self._merges.encode(probe_words) != self._by_library(
            probe_words
        ):
            self._merges = None

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts and the offsets of each text."""
        if not self._by_word:
            return _unpack_array(self._by_library(texts), "<u4")
        vocabulary, codes, offsets = split_words(texts, _IDENTITY_BYTE_TABLE)
        ids, word_offsets = _unpack_array(self._words(vocabulary).take(codes), "<u4")
        return ids, word_offsets[offsets]

    def _words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        if not self._merges:
            return self._by_library(words)
        is_plain = np.asarray(
            pc.match_substring_regex(words.view(pa.string()), _PLAIN_WORD)
        )
        is_plain = is_plain & (pc.binary_length(words).to_numpy() <= _MAX_PLAIN_BYTES)
        plain_words = words.filter(is_plain)
        sample = slice(None, None, _VALIDATION_INTERVAL)
        plain_ids = self._merges.encode(plain_words)
        if len(plain_words) and plain_ids[sample] != self._by_library(
            plain_words[sample]
        ):
            raise RuntimeError("the tokenizers library disagrees on a word")
        all_ids = pa.concat_arrays(
            [plain_ids, self._by_library(words.filter(~is_plain))]
        )
        positions = np.where(
            is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
        )
        return all_ids.take(positions - 1)

    def _by_library(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        ids, lengths = [], []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts[start : start + _TEXT_BATCH_SIZE].to_pylist()
            batch = [text.decode(errors="replace") for text in batch]
            for encoding in self._library.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return pack_runs(np.array(ids, "<u4"), lengths_to_offsets(lengths))


class _Merges:
    """Vectorised byte-pair encoding of plain words, for vocabularies with an end-of-word suffix."""

    @classmethod
    def of(cls, model: dict) -> "_Merges | None":
        is_compatible = model.get("end_of_word_suffix") and len(model["vocab"]) < _ID
        has_unsupported_options = model.get("continuing_subword_prefix") or model.get(
            "ignore_merges"
        )
        return (
            cls(model)
            if is_compatible
            and not has_unsupported_options
            and len(model["merges"]) < _NO_RANK
            else None
        )

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 16 | vocab[right] for left, right in pairs], "uint32"
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.uint32
        )
        # Byte-to-id lookup tables for non-final and final positions in a word.
        self._inner, self._last = np.zeros((2, 256), np.uint32)
        alphabet = _LETTERS + _MARKS
        symbols = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(
            alphabet
        )
        for byte, symbol in zip(alphabet.encode(), symbols[0][0]):
            self._inner[byte], self._last[byte] = vocab.get(symbol, 0), vocab.get(
                symbol + suffix, 0
            )
        self._known = self._known_ids = pa.array([b""])

    def encode(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return each word's packed ids, encoding its letters and punctuation as separate words."""
        data, offsets = _unpack_array(pc.utf8_lower(words.view(pa.string())), "u1")
        n_punctuation = np.diff(
            np.searchsorted(np.flatnonzero(_IS_PUNCTUATION[data]), offsets)
        )
        boundaries = np.append(
            np.column_stack([offsets[:-1], offsets[1:] - n_punctuation]), len(data)
        )
        n_cached = len(self._known)
        parts = pa.concat_arrays(
            [self._known, pack_runs(data, boundaries)]
        ).dictionary_encode()
        part_ids = pa.concat_arrays(
            [self._known_ids, self._merge(parts.dictionary[n_cached:])]
        )
        self._known = parts.dictionary[:_WORD_CACHE_SIZE]
        self._known_ids = part_ids[:_WORD_CACHE_SIZE]
        ids, part_offsets = _unpack_array(
            part_ids.take(parts.indices[n_cached:]), "<u4"
        )
        return pack_runs(ids, part_offsets[::2])

    def _merge(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Apply BPE merges to words grouped by token count, longest first.

        Each word merges its lowest-ranked pair and then moves to the next shorter group.
        """
        data, offsets = _unpack_array(words, "u1")
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        ids = self._inner[data]
        ids[offsets[1:] - 1] = self._last[data[offsets[1:] - 1]]
        ids[:-1] = self._ranked(ids[:-1], ids[1:])
        ids[offsets[1:] - 1] |= _NO_RANK << 16
        counts = np.zeros_like(lengths)
        active = np.empty(0, np.int64)
        cells = ids[:0]
        for width in range(lengths.max(initial=0), 0, -1):
            new_words = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            active = np.append(active, new_words)
            cells = np.append(cells, ids[starts[new_words, None] + columns])
            best_column = cells.reshape(-1, width).argmin(axis=1)
            merge_index = np.arange(len(active)) * width + best_column
            can_merge = cells[merge_index] >> 16 < _NO_RANK
            ids[starts[active[~can_merge], None] + columns] = cells.reshape(-1, width)[
                ~can_merge
            ]
            counts[active[~can_merge]] = width

            active = active[can_merge]
            best_column = best_column[can_merge]
            merge_index = merge_index[can_merge]
            left = merge_index[best_column > 0]
            right = merge_index[best_column < width - 2]
            keep_mask = np.repeat(can_merge, width)
            cells[merge_index], keep_mask[merge_index + 1] = (
                self._merged[cells[merge_index] >> 16] | _NO_RANK << 16,
                False,
            )
            cells[left - 1] = self._ranked(cells[left - 1], cells[left])
            cells[right] = self._ranked(cells[right], cells[right + 2])
            cells = cells[keep_mask]
        return pack_runs(
            ids[concat_ranges(starts, counts)] & _ID, lengths_to_offsets(counts)
        )

    def _ranked(self, cells: np.ndarray, next_cells: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(cells << 16 | next_cells & _ID)
        return ranks.astype(np.uint32) << 16 | cells & _ID


def _unpack_array(values: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    return unpack_runs(pa.chunked_array([values]), dtype)

"""Vectorized word tokenization and shingling."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillmark.llm.arrays import mix64, lengths_to_offsets, concat_ranges, is_run_start
from tillmark.llm.batches import concat_bytes, value_offsets

_BYTES = [bytes([value]) for value in range(256)]

# Tables for ``bytes.translate``. Both lowercase A-Z and leave non-ASCII bytes unchanged.
# They differ in their delimiters: whitespace only, or any non-alphanumeric ASCII character.
WHITESPACE_SPLIT_TABLE = b"".join(byte.lower() for byte in _BYTES)
PUNCTUATION_SPLIT_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


class TokenizedTexts(NamedTuple):
    """The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.BinaryArray, translation_table: bytes) -> TokenizedTexts:
    """Apply ``translation_table`` to the bytes of ``texts`` and split on ASCII whitespace."""
    byte_offsets = value_offsets(texts)
    normalized = pa.StringArray.from_buffers(
        len(texts),
        pa.py_buffer(byte_offsets - byte_offsets[0]),
        pa.py_buffer(concat_bytes(texts).translate(translation_table)),
    )
    token_lists = pc.ascii_split_whitespace(normalized)
    tokens = token_lists.flatten().view(pa.binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def shingle_sets(texts: pa.BinaryArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each text's distinct ``width``-word shingles, and per-text offsets.

    A text with fewer than ``width`` words produces one shingle; a text with no words produces none.
    """
    vocabulary, codes, offsets = split_words(texts, WHITESPACE_SPLIT_TABLE)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary)
    )
    lengths = np.diff(offsets)
    # Zero-pad each text so that shingles never cross text boundaries and short texts fill a window.
    starts = offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(codes) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes[codes]
    rolling = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling = (
            rolling * np.uint64(0x9E3779B97F4A7C15)
            + padded[shift : shift + len(rolling)]
        )

    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    shingles = mix64(rolling[concat_ranges(starts, counts)])
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]

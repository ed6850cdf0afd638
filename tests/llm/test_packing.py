"""Test sequence packing: swaps against exhaustive search, and pieces against the tokenizers library."""

import math
import os
import random
import string
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCS_SCHEMA,
    with_conflicting_columns,
    documents,
    random_text,
)
from tests.support import assert_rows_equal, collect_rows, table
from tillmark.llm import bins
from tillmark.llm.bins import pack_best_fit_decreasing, improve_packing
from tillmark.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from tillmark.llm.queries import packed_pieces, read_table
from tillmark.llm.token_ids import Encoder, read_tokenizer


def load_reference_tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_pieces(rows, capacity):
    tokenizer = load_reference_tokenizer()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), np.array(
                piece_ids, "<u4"
            ).tobytes()


def check_sequence_lengths(pieces, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit ``capacity``."""
    piece_lengths = defaultdict(list)
    rows = collect_rows(pieces.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(rows):
        assert offset == sum(piece_lengths[sequence_id]) and offset + length <= capacity
        piece_lengths[sequence_id].append(length)
    return [sum(lengths) for lengths in piece_lengths.values()]


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        pytest.param([[6], [3]], [[3, 6]], id="move"),
        pytest.param([[4, 5], [6]], [[4, 6], [5]], id="one_for_one"),
        pytest.param([[1, 2, 6], [4, 4]], [[1, 2, 4], [4, 6]], id="two_for_one"),
        pytest.param([[4, 5], [3, 3]], [[3, 3, 4], [5]], id="one_for_two"),
    ],
)
def test_applies_each_swap_type(start, expected):
    lengths = sum(start, [])
    offsets = [0, *accumulate(map(len, start))]
    packing = improve_packing(
        [list(range(*span)) for span in zip(offsets, offsets[1:])], lengths, 10
    )
    assert (
        sorted(sorted(lengths[item] for item in items) for items in packing) == expected
    )


@pytest.mark.parametrize("seed", range(20))
def test_local_search_ends_with_no_improving_swap(seed, monkeypatch):
    monkeypatch.setattr(bins, "_PATIENCE", math.inf)
    rng = random.Random(seed)
    lengths = [rng.randint(10, 60) for _ in range(40)]
    packing = improve_packing([[item] for item in range(40)], lengths, 100)
    assert sorted(sum(packing, [])) == list(range(40))
    for target_bin, source_bin in permutations(
        [[lengths[item] for item in items] for items in packing], 2
    ):
        assert sum(target_bin) <= 100
        for n_removed, n_added in [(0, 1), (1, 1), (2, 1), (1, 2)] * (
            sum(target_bin) >= sum(source_bin)
        ):
            for removed in combinations(target_bin, n_removed):
                gains = (
                    sum(added) - sum(removed)
                    for added in combinations(source_bin, n_added)
                )
                assert not any(0 < gain <= 100 - sum(target_bin) for gain in gains)


def test_swaps_eliminate_most_bins_wasted_by_best_fit():
    # Triplets that each fill a bin exactly are the classic hard case for best fit.
    rng, lengths = random.Random(0), []
    for _ in range(500):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1_000 - first) // 2)
        lengths += [first, second, 1_000 - first - second]
    initial_packing = pack_best_fit_decreasing(lengths, 1_000)
    assert (
        len(initial_packing) > 560
        and len(improve_packing(initial_packing, lengths, 1_000)) < 530
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer = load_reference_tokenizer(name)
    encoder = Encoder(read_tokenizer(None, name))
    edge_cases = [*" \t\n\x0b\x1c\x85\xa0 ́'.,Σİe1s", "'ll", "<|endoftext|>"]
    text_strategy = st.lists(
        st.sampled_from(edge_cases) | st.characters(codec="utf-8")
    ).map("".join)

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.lists(text_strategy, min_size=1))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


def test_bpe_merges_on_latin1_words_match_reference_tokenizer():
    rng = random.Random(0)
    letters = [*filter(str.isalpha, map(chr, range(256))), *"aaeent" * 30]
    words = ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(5_000)]
    punctuation = (
        "".join(rng.choices(string.punctuation, k=rng.randrange(4))) for _ in words
    )
    text = " ".join([*map(str.__add__, words, punctuation), "a" * 33])
    ids, _ = Encoder(read_tokenizer(None, DEFAULT_TOKENIZER)).encode(
        pa.array([text.encode()])
    )
    assert (
        ids.tolist()
        == load_reference_tokenizer().encode(text, add_special_tokens=False).ids
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        " \n",
        "a " * 63,
        "a " * 64,
        "a " * 127,
        "Ünï 雲😀",
        random_text(0, 30_000),
    ]
    rows = [*enumerate(texts), (None, "unnamed"), *[(50, "copied text")] * 1_500]
    docs = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "length", "key", "piece", "serial"
    )
    pieces = pack_documents(docs, capacity=64)
    assert_rows_equal(pieces.drop("sequence_id", "offset"), reference_pieces(rows, 64))
    sequences = {row[0]: row[1:] for row in collect_rows(assemble_sequences(pieces))}
    assert sorted(check_sequence_lengths(pieces, 64)) == sorted(
        n_tokens for n_tokens, *_ in sequences.values()
    )
    for *_, piece_bytes, sequence_id, offset in collect_rows(pieces):
        _, offsets, sequence_bytes = sequences[sequence_id]
        assert offset in offsets and sequence_bytes[4 * offset :].startswith(
            piece_bytes
        )
    assert_rows_equal(pack_documents(documents(spark, [])), [])


def test_multi_pool_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    docs = documents(spark, ["a " * rng.randint(2, 60) for _ in range(900)])
    pieces = pack_documents(docs, capacity=100, pool_sequences=10)
    sequence_lengths = check_sequence_lengths(pieces, 100)
    # Packed independently, each of the 29 pools would leave a sequence half empty.
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 100) + 2
    repartitioned_pieces = pack_documents(
        docs.repartition(5), capacity=100, pool_sequences=10
    )
    assert_rows_equal(repartitioned_pieces, collect_rows(pieces))


def test_full_table_packs_into_minimum_number_of_sequences(spark, typical_extract):
    docs = collect_rows(
        read_table(spark, typical_extract, "documents").select("doc_id", "text")
    )
    pieces = packed_pieces(spark, typical_extract)
    expected = [
        (*piece, zlib.crc32(piece_bytes))
        for *piece, piece_bytes in reference_pieces(docs, 4_096)
    ]
    assert_rows_equal(pieces.drop("sequence_id", "offset"), expected)
    sequence_lengths = check_sequence_lengths(pieces, 4_096)
    assert len(sequence_lengths) == math.ceil(sum(sequence_lengths) / 4_096)

"""Test SentencePiece encoding and decoding against the sentencepiece library."""

import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    DOCS_SCHEMA,
    with_conflicting_columns,
    documents,
    random_text,
)
from tests.support import assert_rows_equal, collect_rows, table
from tillmark.llm.piece_model import PieceModel
from tillmark.llm.pieces import DEFAULT_MODEL, decode_documents, encode_documents
from tillmark.llm.queries import read_table, token_digests

SERIALIZED_MODEL = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
MODEL = PieceModel(SERIALIZED_MODEL)
LIBRARY = SentencePieceProcessor(model_proto=SERIALIZED_MODEL)
TEXT_FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "\t",
    "the",
    "a",
    "aaa",
    "ing",
    "=",
    "====",
    "<s>",
    "é",
    "雲",
    "\0",
]


def expected_row(doc_id, text):
    ids = LIBRARY.encode(text or "", add_bos=True, add_eos=True)
    return doc_id, len(ids), ids, LIBRARY.decode(ids)


@settings(max_examples=1_000, deadline=None, database=None)
@given(
    (st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)).map(str.encode)
    | st.binary()
)
def test_encoding_arbitrary_bytes_matches_sentencepiece(text):
    assert np.frombuffer(MODEL.encode([text])[0], "<u4").tolist() == LIBRARY.encode(
        text
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    rng = random.Random(0)
    id_pool = [0, *range(3, 300), 28705, *rng.sample(range(32_000), 200)]
    sequences = [
        [1, *rng.choices(id_pool, k=rng.randrange(6)), 2] for _ in range(2_000)
    ]
    tokens_df = table(
        spark, zip([*sequences, None, [], [None, 272]]), "token_ids array<int>"
    )
    decoded = decode_documents(with_conflicting_columns(tokens_df, "decoded")).select(
        "decoded"
    )
    assert [text for text, in collect_rows(decoded)] == [
        *LIBRARY.decode(sequences),
        "",
        "",
        "the",
    ]
    with pytest.raises(PySparkException, match="outside the vocabulary"):
        decode_documents(table(spark, [([32_000],)], "token_ids array<int>")).collect()


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        " " * 100,
        "a" * 20_001,
        random_text(0, 100_000),
        "\U0010ffff▁x",
    ]
    rows = [*enumerate(texts), (None, "unnamed"), (1, "")]
    docs = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA), "n_tokens")
    encoded = encode_documents(docs, keep=["doc_id", "n_tokens"], checked_share=1)
    assert_rows_equal(encoded, [expected_row(*row) for row in rows])
    assert_rows_equal(encode_documents(documents(spark, [])), [])


def test_sentencepiece_mismatch_fails_job(spark, monkeypatch):
    monkeypatch.setattr(PieceModel, "encode", lambda self, texts: [b"" for _ in texts])
    with pytest.raises(PySparkException, match="sentencepiece disagrees"):
        encode_documents(documents(spark, ["the end"])).collect()


def test_single_mismatch_in_batch_fails_job(spark, monkeypatch):
    original_encode = PieceModel.encode

    def faulty_encode(self, texts):
        return [
            b"" if text == b"rare" else ids
            for text, ids in zip(texts, original_encode(self, texts))
        ]

    monkeypatch.setattr(PieceModel, "encode", faulty_encode)
    docs = documents(spark, ["the end"] * 7 + ["rare"] + ["the end"] * 92).coalesce(1)
    with pytest.raises(PySparkException, match="sentencepiece disagrees on b'rare'"):
        encode_documents(docs).collect()


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel(b"")


def test_full_table_digests_match_sentencepiece(spark, typical_extract):
    docs = read_table(spark, typical_extract, "documents").select("doc_id", "text")
    expected = []
    for doc_id, n_tokens, ids, text in (
        expected_row(*row) for row in collect_rows(docs)
    ):
        hash_inputs = struct.pack(f"<{n_tokens}I", *ids), text.encode()
        expected.append(
            (doc_id, n_tokens, *(sha256(data).hexdigest() for data in hash_inputs))
        )
    assert_rows_equal(token_digests(spark, typical_extract), expected)

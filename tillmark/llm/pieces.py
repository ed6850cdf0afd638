"""SentencePiece document encoding and decoding, validated against the sentencepiece library."""

import math
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor

from tillmark.llm.arrays import lengths_to_offsets
from tillmark.llm.batches import column, map_texts, pack_runs
from tillmark.llm.piece_model import PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_documents(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    checked_share: float = 1.0,
) -> DataFrame:
    """Tokenize each text, adding BOS and EOS tokens, and decode the ids back to text.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR`` and is read only on the
    driver. By default, every text in each Arrow batch is validated against the sentencepiece
    library, and any mismatch fails the job. A ``checked_share`` below 1 validates only that
    fraction, with at least one text per batch.

    Returns one row per input row: the ``keep`` columns, ``n_tokens``, ``token_ids`` and
    ``decoded``. The ids are an array, or little-endian uint32 bytes if ``packed`` is set. A null or
    empty text encodes to just BOS and EOS and decodes to an empty string. Texts are never
    truncated, and score ties are broken by merging the leftmost pair. Duplicate rows get identical
    results, and empty input returns no rows. Other columns are ignored, and an output column
    replaces any ``keep`` column of the same name.
    """
    model_proto = _read_model(model_path)
    model = PieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)

    def encode_batch(texts: pa.BinaryArray) -> list:
        documents = texts.to_pylist()
        encoded = [
            model.begin + packed_ids + model.end
            for packed_ids in model.encode(documents)
        ]
        ids = np.frombuffer(b"".join(encoded), "<i4")
        offsets = lengths_to_offsets([len(packed_ids) // 4 for packed_ids in encoded])
        decoded = model.decode(ids, offsets)
        sample_rows = _evenly_spaced_indices(len(documents), checked_share)
        expected = reference.encode(
            [documents[row] for row in sample_rows],
            add_bos=True,
            add_eos=True,
            num_threads=1,
        )
        for row, ref_ids, ref_text in zip(
            sample_rows, expected, reference.decode(expected, num_threads=1)
        ):
            if (
                ids[offsets[row] : offsets[row + 1]].tolist() != ref_ids
                or decoded[row] != ref_text
            ):
                raise RuntimeError(
                    f"sentencepiece disagrees on {documents[row][:80]!r}"
                )
        token_ids = pack_runs(ids, offsets) if packed else _to_list_array(ids, offsets)
        return [np.diff(offsets), token_ids, decoded]

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return map_texts(docs, text, keep, schema, encode_batch)


def decode_documents(
    df: DataFrame, model_path: str | None = None, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode the array column ``ids`` into ``decoded``, replacing any column of that name.

    A null or empty array decodes to an empty string, and null ids are skipped. Each byte piece that
    is not part of a valid character becomes U+FFFD. An out-of-vocabulary id fails the job.
    """
    model = PieceModel(_read_model(model_path))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            offsets = lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            yield pa.array(
                model.decode(id_lists.flatten().to_numpy(), offsets), pa.string()
            )

    return df.withColumn("decoded", decode(array_compact(column(ids))))


def _read_model(model_path: str | None) -> bytes:
    if model_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a model, or name its folder in TOKENIZER_DIR"
            )
        model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return Path(model_path).read_bytes()


def _evenly_spaced_indices(n_rows: int, fraction: float) -> list[int]:
    count = min(n_rows, max(1, math.ceil(n_rows * fraction)))
    return [i * n_rows // count for i in range(count)]


def _to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

"""Document quality scoring with a byte-level convolutional network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, length, lit, xxhash64

from tillmark.llm.batches import column, map_texts, text_bytes
from tillmark.llm.convnet import Weights, fit, predict_probabilities
from tillmark.llm.groups import stored
from tillmark.session import create_small_dataframe


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_documents: int = 6_000,
    max_bytes: int = 32 << 20,
    steps: int = 600,
    seed: int = 0,
) -> Weights:
    """Train the network on a sample of the documents labeled 0 or 1 in ``labels``.

    Documents are sampled by id hash, without truncation, up to ``max_documents`` texts and
    ``max_bytes`` in total. The model does not depend on input partitioning. Labels that are null,
    are neither 0 nor 1, or have a null or unmatched id are ignored. Multiple labels for a document
    are averaged, and duplicate documents count once. With no training examples, the model scores
    every text 0.5.
    """
    target = column(label).try_cast("double")
    valid_labels = labels.filter(target.isin(0, 1)).select(
        column(id_column).alias("id"), target.alias("y")
    )
    texts = docs.select(column(id_column).alias("id"), text_bytes(text).alias("text"))
    doc_labels = (
        valid_labels.groupBy("id")
        .agg(avg("y").alias("y"))
        .join(texts.select("id"), "id", "semi")
    )
    shuffled_labels = doc_labels.withColumn("lot", xxhash64("id", lit(seed))).orderBy(
        "lot"
    )
    examples = texts.join(broadcast(shuffled_labels.limit(max_documents)), "id")
    examples = stored(
        examples.withColumn("lot", xxhash64("lot", "text")).drop("id").distinct()
    )

    sizes = (
        examples.select("lot", length("text"))
        .orderBy("lot")
        .limit(max_documents)
        .collect()
    )
    sample_keys, remaining_bytes = [], max_bytes
    for sample_key, size in sizes:
        if size <= remaining_bytes:
            sample_keys.append([sample_key])
            remaining_bytes -= size
    sample_keys_df = broadcast(
        create_small_dataframe(docs.sparkSession, sample_keys, "lot long")
    )
    sample = examples.join(sample_keys_df, "lot", "semi").toArrow().sort_by("lot")
    return fit(sample["text"].to_pylist(), sample["y"].to_numpy(), steps, seed)


def score_quality(
    docs: DataFrame,
    model: Weights,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict the probability that each text is high quality, using only its raw bytes.

    Returns one row per input row: the ``keep`` columns and a ``score`` from 0 to 1. A null text is
    scored as an empty string, which is a single chunk of padding. The chunks cover every byte,
    regardless of text length. Duplicate rows get identical scores, and empty input returns no rows.
    Other columns are ignored, and the output replaces any ``keep`` column named ``score``.
    """
    return map_texts(
        docs,
        text,
        keep,
        "score double",
        lambda texts: [predict_probabilities(model, texts.to_pylist())],
    )

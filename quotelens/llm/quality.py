"""Score document quality using attention over passages.

Labels are document-level only. The model learns from them which passages matter, so low-quality
content affects the score even deep inside a long text. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from quotelens.llm.arrays import (
    build_binary_column,
    binary_column_to_numpy,
    iter_chunk_ranges,
    rebatch,
    releasing_memory,
)
from quotelens.llm.attention import (
    AttentionModel,
    TrainingSettings,
    fit_attention_model,
)
from quotelens.llm.passages import N_FEATURES, PASSAGE_BYTES, extract_passage_features
from quotelens.llm.tables import doc_id, packed_row, text, unpack_row
from quotelens.sources.filesystem import read_json, write_json

QUALITY_THRESHOLD = 0.7

_BYTES_PER_BATCH = 4 << 20


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_192,
    max_passages: int = 65_536,
    settings: TrainingSettings = TrainingSettings(),
) -> AttentionModel:
    """Train on the text of documents whose ``quality`` in ``labels`` is 0 or 1.

    Training uses a seeded sample of whole documents, capped at ``max_documents`` documents and
    ``max_passages`` passages in total (0.4 kB of features each). Other label values are ignored,
    and the minimum is used if an id has several labels. With only one class, the model always
    predicts that class. With no labelled documents, it predicts 1 and so rejects nothing.
    """
    valid_labels = labels.select(doc_id(), col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    texts = docs.select(doc_id(), text()).withColumn("text_hash", xxhash64("text"))
    n_passages = greatest(ceil(octet_length("text") / PASSAGE_BYTES), lit(1))
    passage_counts = texts.select(
        "doc_id", "text_hash", n_passages.alias("n_passages")
    ).distinct()
    eligible = passage_counts.filter(col("n_passages") <= max_passages).join(
        valid_labels, "doc_id"
    )

    sort_keys = [xxhash64(lit(settings.seed), "doc_id"), "doc_id", "text_hash"]
    candidates = eligible.orderBy(*sort_keys).limit(max_documents)
    with_running_total = candidates.withColumn(
        "filled", F.sum("n_passages").over(Window.orderBy(*sort_keys))
    )
    sample = broadcast(with_running_total.filter(col("filled") <= max_passages))
    joined = texts.join(sample, ["doc_id", "text_hash"])
    training_docs = joined.select("filled", "label", "text").distinct()
    bags = training_docs.mapInArrow(
        _extract_batch_features, "filled long, label double, features binary"
    )
    bags = bags.toArrow().sort_by("filled")
    data, offsets = binary_column_to_numpy(bags["features"])
    instances = data.view(np.float16).reshape(-1, N_FEATURES)
    offsets //= N_FEATURES * instances.itemsize
    return fit_attention_model(instances, offsets, bags["label"].to_numpy(), settings)


def save_quality_model(model: AttentionModel, spark: SparkSession, path: str) -> None:
    """Write the model weights to a single JSON file."""
    write_json(
        spark,
        path,
        {name: weights.tolist() for name, weights in model._asdict().items()},
        None,
    )


def load_quality_model(spark: SparkSession, path: str) -> AttentionModel:
    """Load a model written by ``save_quality_model``."""
    return AttentionModel(
        **{name: np.array(weights) for name, weights in read_json(spark, path).items()}
    )


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the text is of good quality.

    The score depends only on the text and covers every passage. A null or empty text is scored as
    one empty passage. Rows are scored independently, regardless of id. Texts are never truncated,
    so memory use is proportional to text length.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for start, end in iter_chunk_ranges(
            binary_column_to_numpy(texts)[1], _BYTES_PER_BATCH
        ):
            features, offsets = extract_passage_features(texts[start:end])
            encoded = np.concatenate([model.encode(chunk) for chunk in features])
            scores.append(model.attend(encoded, offsets).scores)
        return pa.array(np.concatenate(scores))

    @arrow_udf("double")
    @releasing_memory
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(score_texts, batches)

    return docs.withColumn("score", score(text()))


def drop_low_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, with columns unchanged."""
    scored = score_quality(docs.select(packed_row(), "text"), model)
    return unpack_row(scored.filter(col("score") >= threshold))


def _extract_batch_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", _BYTES_PER_BATCH):
        features, offsets = extract_passage_features(batch["text"])
        feature_matrix = np.concatenate(list(features), dtype=np.float16)
        column = build_binary_column(
            feature_matrix.ravel().view(np.uint8), offsets * feature_matrix[0].nbytes
        )
        yield batch.drop_columns(["text"]).append_column("features", column)

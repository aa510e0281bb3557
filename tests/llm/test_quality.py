"""Tests for the quality classifier's gradients, attention weights and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotelens.functions.frames import create_literal_table
from quotelens.llm import queries
from quotelens.llm.attention import TrainingSettings, fit_attention_model
from quotelens.llm.passages import extract_passage_features
from quotelens.llm.quality import drop_low_quality, fit_quality_model, score_quality
from quotelens.llm.tables import read_input
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    read_column_by_key,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy_without_label_leakage(session, medium_data, tmp_path):
    labels = read_column_by_key(medium_data, "labels", "doc_id", "quality")
    rows = collect_by_id(queries.quality_scores(session, medium_data))
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in rows.items())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows.values()
    )
    for label in (0, 1):
        test_ids = [
            n for n, quality in labels.items() if quality == label and is_held_out(n)
        ]
        assert np.mean([rows[doc_id].predicted == label for doc_id in test_ids]) >= 0.9

    flipped = [quality ^ is_held_out(doc_id) for doc_id, quality in labels.items()]
    corrupted_labels = pa.table({"doc_id": list(labels), "quality": flipped})
    pq.write_table(corrupted_labels, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    assert collect_by_id(queries.quality_scores(session, str(tmp_path))) == rows


def test_attention_detects_single_spam_passage_in_long_document():
    # The spam text is synthetic.
    def make_text(seed: int, n_words: int, has_spam: bool) -> str:
        words = generate_words(seed, n_words)
        words.insert(n_words - seed % 200, "BUY!!! NOW$$$ " * 40 * has_spam)
        return " ".join(words)

    def build_bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        features, offsets = extract_passage_features(pa.array(texts))
        return np.concatenate(list(features)), offsets

    train_bags = build_bags(
        [make_text(seed, 200 + 10 * seed, seed % 2 == 0) for seed in range(120)]
    )
    model = fit_attention_model(
        *train_bags, np.arange(120) % 2, TrainingSettings(steps=400)
    )
    instances, offsets = build_bags(
        [make_text(1000, 4000, True), make_text(1001, 4000, False)]
    )
    result = model.attend(model.encode(instances), offsets)
    assert result.scores[0] < 0.3 < 0.7 < result.scores[1]
    assert result.attention[: offsets[1]].argmax() >= offsets[1] - 2


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 4))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])
    model = fit_attention_model(
        instances, offsets, labels, TrainingSettings(3, 2, steps=2)
    )

    def compute_loss() -> float:
        scores = model.attend(model.encode(instances), offsets).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for weights, grads in zip(
        model, model.gradient(instances, offsets, labels), strict=True
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grads[index], abs=1e-5
            )


def test_scores_and_filters_edge_case_rows_preserving_columns(session):
    clean_texts = [" ".join(generate_words(seed, 80)) for seed in range(20)]
    texts = clean_texts + [text.upper().replace(" ", "!! ") for text in clean_texts]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(40)]
    labels += [(3, None), (4, 7), (None, 0), (25, 1), (999, 0)]
    model = fit_quality_model(
        documents(session, texts),
        create_literal_table(session, labels, LABEL_SCHEMA),
        30,
    )

    ids = [None, *[1] * len(EDGE_CASE_TEXTS), 2]
    docs = with_conflicting_columns(
        documents(session, [clean_texts[0], *EDGE_CASE_TEXTS, texts[-1]], ids)
    )
    scores = {row.text: row.score for row in score_quality(docs, model).collect()}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""])
    assert scores[texts[-1]] < 0.7 <= scores[clean_texts[0]]
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    expected = {(text, "mine") for text, score in scores.items() if score >= 0.7}
    assert {(row.text, row.score) for row in filtered_df.collect()} == expected


def test_saved_model_matches_reference_forward_pass(session, small_data, tmp_path):
    docs = read_input(session, small_data, "documents")
    model = queries.trained_quality_model(docs, small_data, str(tmp_path))
    loaded_model = queries.trained_quality_model(
        session.range(0), "no folder", str(tmp_path)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 700)),
        " ".join(generate_words(1, 5000)) * 100,
    ]
    rows = collect_by_id(score_quality(documents(session, texts), loaded_model))
    for doc_id, text in enumerate(texts):
        total_weight, pooled = 0, 0
        for passage in np.concatenate(
            list(extract_passage_features(pa.array([text or ""]))[0])
        ):
            encoded = np.tanh(passage @ model.encoder + model.encoder_bias)
            gated = np.tanh(encoded @ model.content) / (
                1 + np.exp(-encoded @ model.gate)
            )
            weight = np.exp(gated @ model.attention)
            total_weight = total_weight + weight
            pooled = pooled + weight * encoded
        odds = np.exp(pooled / total_weight @ model.output + model.output_bias[0])
        assert rows[doc_id].score == pytest.approx(odds / (1 + odds), abs=1e-9)


def test_model_trained_without_labels_accepts_all_documents(session):
    docs = documents(session, ["some text", None])
    model = fit_quality_model(
        docs.limit(0), create_literal_table(session, [], LABEL_SCHEMA)
    )
    assert [row.score for row in score_quality(docs, model).collect()] == [1.0, 1.0]
    assert drop_low_quality(docs.limit(0), model).collect() == []

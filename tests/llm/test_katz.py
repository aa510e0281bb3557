"""Tests for Katz backoff against a dict-based reference model, and for n-gram serialization."""

from __future__ import annotations

import random
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from quotelens.llm import ngrams, queries
from quotelens.llm.katz import KatzSettings, fit_and_score, fit_katz, score_documents
from quotelens.llm.katz_store import load_katz, save_katz
from quotelens.llm.parcels import pack, unpack
from quotelens.llm.word_ids import TaskSizes
from quotelens.session import scratch_scope, get_shared_dir
from tests.llm.brute_force import ReferenceKatz
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_column_by_key,
    with_conflicting_columns,
)

SCORE_COLUMNS = ["n_tokens", "n_known", "base_score", "score", "train_tokens"]

hypothesis_settings = settings(database=None, deadline=None)


def generate_zipf_texts(seed: int, count: int) -> list[str]:
    """Generate Zipf-distributed texts in which the top word accounts for a third of all tokens."""
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(900)]
    weights = [1 / (rank + 1) ** 1.4 for rank in range(900)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 50)))
        for _ in range(count)
    ]


def assert_scores(rows, texts, reference: ReferenceKatz) -> None:
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        assert [row[c] for c in SCORE_COLUMNS] == pytest.approx(
            reference.scores(text), rel=1e-9
        )


def test_document_scores_match_brute_force(session, small_data):
    texts = read_column_by_key(small_data, "documents", "doc_id", "text")
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    scratch_dir = Path(urlparse(get_shared_dir(session)).path)
    existing_paths = set(scratch_dir.iterdir())
    rows = collect_by_id(queries.language_model_scores(session, small_data))
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1
    assert {doc_id for doc_id, row in rows.items() if row.held_out} == held_out
    reference = ReferenceKatz((texts[doc_id] for doc_id in texts.keys() - held_out), 3)
    assert_scores([rows[doc_id] for doc_id in texts], list(texts.values()), reference)


def test_reference_probabilities_sum_to_one_for_each_context():
    reference = ReferenceKatz(
        [*generate_zipf_texts(0, 300), *["always the same"] * 9], 3
    )
    words = [*reference.seen[()], b"unknown"]
    for context in [
        (0, 0),
        (b"w0", b"w0"),
        (b"w3", b"w90"),
        (b"always", b"the"),
        (b"x", b"y"),
    ]:
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1)


def test_skewed_contexts_score_correctly_with_sharding_and_multi_hop_routing(session):
    train_texts = [
        *generate_zipf_texts(0, 300),
        *["always the same"] * 9,
        *EDGE_CASE_TEXTS[:-1],
    ]
    config = KatzSettings(
        order=4, sizes=TaskSizes(block_bytes=2000, shard_entries=300, fan_out=4)
    )
    model = fit_katz(documents(session, train_texts), config)
    assert all(level.route.n_addresses > 4 for level in model.levels)

    texts = [
        *generate_zipf_texts(1, 200),
        *train_texts[::5],
        "ALWAYS the w0",
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(
        score_documents(
            with_conflicting_columns(documents(session, texts)), model
        ).collect()
    )
    assert_scores(rows, texts, ReferenceKatz(train_texts, 4))


def test_scores_duplicate_rows_null_ids_and_large_documents(session):
    long_text = " ".join(generate_zipf_texts(2, 100)) * 400
    assert len(long_text) > 3_000_000
    texts = ["a b", "a b", "b a c", "never learned", long_text]
    docs = documents(session, texts, ids=[1, 1, 1, None, 2])
    scored = fit_and_score(
        docs, col("doc_id") > 0, KatzSettings(order=2, waves=1)
    ).collect()
    rows = sorted(scored, key=lambda row: (row.doc_id or 1.5, row.n_tokens))
    assert [row.is_training for row in rows] == [True, True, True, False, True]
    assert_scores(rows, texts, ReferenceKatz([*texts[:3], long_text], 2))


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(session):
    model = fit_katz(documents(session, []), KatzSettings(waves=1))
    assert score_documents(documents(session, ["a b"]), model).collect() == [
        (0, 3, 0, 0, 0, 0)
    ]
    assert score_documents(documents(session, []), model).collect() == []


@pytest.mark.parametrize("n_texts", [0, 120])
def test_saved_model_matches_brute_force_after_scratch_cleanup(
    session, tmp_path, n_texts
):
    train_texts = generate_zipf_texts(3, n_texts)
    model_dir = str(tmp_path)
    config = KatzSettings(waves=1, sizes=TaskSizes(shard_entries=300))
    with pytest.raises(FileNotFoundError):
        load_katz(session, model_dir)
    with scratch_scope(session):
        save_katz(fit_katz(documents(session, train_texts), config), model_dir)

    model = load_katz(session, model_dir)
    texts = [*generate_zipf_texts(4, 60), None, "never learned"]
    assert model.settings == config
    with pytest.raises(AnalysisException, match="already exists"):
        save_katz(model, model_dir)
    rows = sorted(score_documents(documents(session, texts), model).collect())
    if train_texts:
        assert all(level.route.n_addresses > 1 for level in model.levels)
        assert_scores(rows, texts, ReferenceKatz(train_texts, 3))
    else:
        assert [row.score for row in rows] == [0] * len(texts)


@hypothesis_settings
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)),
    st.lists(st.floats()),
)
def test_pack_unpack_round_trip(integers, doubles):
    columns = [np.array(integers, np.int64), np.array(doubles, float)]
    for actual, expected in zip(unpack(pack(columns)), columns, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)


@hypothesis_settings
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 5, 2**40])] * 3), min_size=2))
def test_ngram_sorting_search_and_sharding_handle_large_ids(rows):
    table = sorted(set(rows[::2]))
    input_grams = np.array(rows).T
    unique_grams, inverse = ngrams.distinct(input_grams)
    assert list(zip(*unique_grams, strict=True)) == sorted(set(rows))
    assert np.array_equal(unique_grams[:, inverse], input_grams)
    assert ngrams.count(input_grams)[1].tolist() == [
        rows.count(row) for row in sorted(set(rows))
    ]
    is_found, indices = ngrams.search_sorted_ngrams(np.array(table).T, input_grams)
    assert is_found.tolist() == [row in table for row in rows]
    assert [table[i] for i in indices] == [row for row in rows if row in table]
    expected = [sum(boundary <= row for boundary in table) for row in sorted(set(rows))]
    assert ngrams.assign_shards(np.array(table).T, unique_grams).tolist() == expected

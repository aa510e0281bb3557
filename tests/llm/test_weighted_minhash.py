"""Tests for near-duplicate detection against all-pairs weighted Jaccard similarity."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quotelens.llm import queries
from quotelens.llm.shingles import WeightedSampler
from quotelens.llm.weighted_minhash import (
    MinHashSettings,
    drop_near_duplicates,
    duplicate_classes,
)
from tests.llm.brute_force import near_duplicate_classes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    read_column_by_key,
    with_conflicting_columns,
)


def collect_class_ids(df) -> dict[int, int]:
    rows = collect_by_id(df)
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows.values())
    return {doc_id: row.class_id for doc_id, row in rows.items()}


def test_duplicate_classes_match_brute_force(session, medium_data):
    texts = read_column_by_key(medium_data, "documents", "doc_id", "text")
    expected = near_duplicate_classes(texts)
    assert len(set(expected.values())) < len(set(texts.values()))
    assert (
        collect_class_ids(queries.document_duplicates(session, medium_data)) == expected
    )


def test_tiling_preserves_matches_near_similarity_threshold(session):
    rng = random.Random(3)
    variants = [generate_words(0, 200)]
    for edit_no in range(150):
        words = list(rng.choice(variants))
        for position in rng.sample(range(200), rng.randint(1, 5)):
            words[position] = f"edit{edit_no}"
        variants.append(words)
    texts = [
        " ".join(words)
        for words in variants + [generate_words(n, 60) for n in range(1, 200)]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "?!",
        "Just, three WORDS",
        "just three words.",
    ]
    rng.shuffle(texts)
    expected = near_duplicate_classes(dict(enumerate(texts)))
    assert (
        10
        < len({expected[n] for n, text in enumerate(texts) if "edit" in (text or "")})
        < 120
    )
    settings = MinHashSettings(block_bytes=20_000, tile_shingles=3_000, fan_out=5)
    assert (
        collect_class_ids(duplicate_classes(documents(session, texts), settings))
        == expected
    )


def test_detects_near_duplicates_without_ascii_spaces(session):
    rng, texts = random.Random(4), []
    for first_code_point, alphabet_size in (
        (0x4E00, 3000),
        (0x3042, 80),
        (0x0E01, 40),
        (0x1F600, 60),
    ):
        chars = [
            chr(first_code_point + rng.randrange(alphabet_size)) + "。" * (n % 17 == 0)
            for n in range(400)
        ]
        texts += ["".join(chars), "".join([*chars[:200], "丁", *chars[201:]])]
    for seed, separator in enumerate(["\u00a0", "\u3000", "—"]):
        texts += [
            separator.join(generate_words(seed, 200)),
            " ".join([*generate_words(seed, 199), "changed"]),
        ]
    expected = {doc_id: doc_id - doc_id % 2 for doc_id in range(len(texts))}
    assert near_duplicate_classes(dict(enumerate(texts))) == expected
    assert collect_class_ids(duplicate_classes(documents(session, texts))) == expected


def test_deduplication_keeps_one_row_per_class_and_all_columns(session):
    words = generate_words(1, 300)
    original = " ".join(words)
    edited = " ".join([*words[:-1], "changed"])
    texts = [edited, original, original, "alone", "alone", original, None]
    docs = with_conflicting_columns(
        documents(session, texts, ids=[5, 3, 8, 1, 1, None, 2])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    rows = sorted(
        ((row.doc_id, row.text, row.digest) for row in deduplicated_df.collect()),
        key=str,
    )
    expected = [(1, "alone"), (2, None), (3, original), (None, original)]
    assert rows == [(*row, "mine") for row in expected]


def test_large_documents_are_compared_without_truncation(session):
    prefix, suffix, other_suffix = (
        " ".join(generate_words(seed, 250_000)) for seed in range(3)
    )
    docs = documents(
        session,
        [f"{prefix} {suffix}", f"{prefix} edited {suffix}", f"{prefix} {other_suffix}"],
    )
    assert collect_class_ids(duplicate_classes(docs)) == {0: 0, 1: 0, 2: 2}


def test_empty_input_returns_no_classes(session):
    assert duplicate_classes(documents(session, [])).collect() == []


@pytest.mark.parametrize("n_shingles", [30, 3000])
def test_collision_rate_approximates_weighted_jaccard_similarity(n_shingles):
    rng = np.random.default_rng(n_shingles)
    shingles = rng.integers(-(2**63), 2**63, n_shingles)
    weights_a, weights_b = rng.lognormal(1, 0.7, (2, n_shingles))
    sampler = WeightedSampler(n_bands=200, band_size=5, seed=1)
    collision_rate = np.mean(
        sampler.samples(shingles, weights_a) == sampler.samples(shingles, weights_b)
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.05)


def test_shared_doc_id_merges_duplicate_classes(session):
    first, second, third, fourth, fifth = (
        " ".join(generate_words(seed, 30)) for seed in range(5)
    )
    texts = [first, first, second, second, second, third, third, fourth, fifth]
    docs = documents(session, texts, ids=[1, 5, 5, 6, 7, 7, 3, 9, 9])
    assert collect_class_ids(duplicate_classes(docs)) == {
        1: 1,
        3: 1,
        5: 1,
        6: 1,
        7: 1,
        9: 9,
    }
    assert sorted(drop_near_duplicates(docs).collect()) == [
        (1, first),
        (9, min(fourth, fifth)),
    ]

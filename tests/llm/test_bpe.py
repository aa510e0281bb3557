"""Tests for BPE encoding and decoding against the reference tokenizer."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from quotelens.functions.frames import create_literal_table
from quotelens.llm import bpe, queries
from quotelens.llm.vocabularies import BpeVocabulary, resolve_tokenizer_path
from quotelens.llm.word_table import split_by_frequency
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    executed_plan,
    generate_words,
    read_column_by_key,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary() -> BpeVocabulary:
    return BpeVocabulary.load(resolve_tokenizer_path(queries.BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer.from_str(vocabulary.definition)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_query_matches_tokenizer(session, small_data, tokenizer):
    expected = {}
    for doc_id, text in read_column_by_key(
        small_data, "documents", "doc_id", "text"
    ).items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[doc_id] = (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(text or ""),
        )
    assert collect_by_id(queries.bpe_round_trip(session, small_data)) == expected


def in_two_steps(docs, vocabulary, *bound):
    return bpe.decode(bpe.encode(docs, vocabulary, *bound), vocabulary)


@pytest.mark.parametrize("trip", [in_two_steps, bpe.round_trip])
@pytest.mark.parametrize("frequent_words", [0, 20])
def test_edge_cases_and_duplicates_match_tokenizer(
    session, vocabulary, tokenizer, frequent_words, trip
):
    rng = random.Random(0)
    parts = [*"ab'sé1.<  \n\t ́漢", "'ll", "<|endoftext|>", "\U00031350"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=25)) for _ in range(400)),
    ]
    doc_ids = [None if i % 14 == 5 else i % 14 for i in range(len(texts))]
    rows = trip(
        with_conflicting_columns(documents(session, texts, doc_ids)),
        vocabulary,
        frequent_words,
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in rows
    ) == Counter(
        (
            doc_id,
            tuple(tokenizer.encode(text or "", add_special_tokens=False).ids),
            text or "",
        )
        for doc_id, text in zip(doc_ids, texts, strict=True)
    )


def test_round_trips_multi_megabyte_text(session, vocabulary, tokenizer):
    passage = " " + " ".join(generate_words(0, 5000))
    (row,) = bpe.round_trip(documents(session, [passage * 100]), vocabulary).collect()
    assert row.ids == tokenizer.encode(passage, add_special_tokens=False).ids * 100
    assert row.decoded == passage * 100


def test_decode_matches_tokenizer_without_shuffle(session, vocabulary, tokenizer):
    rng = random.Random(1)
    id_lists = [
        [],
        [50256, 99999],
        *(rng.choices(range(400), k=30) for _ in range(100)),
    ]
    rows = [*enumerate(id_lists), (-1, None), (-2, [64, None, 65])]
    encoded = create_literal_table(session, rows, "piece long, ids array<int>")
    decoded = bpe.decode(encoded, vocabulary)
    expected = {
        n: tokenizer.decode(ids, skip_special_tokens=False)
        for n, ids in enumerate(id_lists)
    }
    assert {row.piece: row.decoded for row in decoded.collect()} == expected | {
        -1: "",
        -2: "ab",
    }
    assert "Exchange" not in executed_plan(decoded)


@pytest.mark.parametrize("trip", [in_two_steps, bpe.round_trip])
def test_empty_input_returns_no_rows(session, vocabulary, trip):
    assert trip(documents(session, []), vocabulary).collect() == []


def test_rejects_normalising_tokenizer(session):
    word_vocabulary = BpeVocabulary.load(resolve_tokenizer_path(queries.WORD_BPE_FILE))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(session, ["text"]), word_vocabulary)


def test_split_by_frequency_selects_top_words_within_limit(session):
    counts_df = session.range(1, 400).selectExpr(
        "string(id) AS word", "100000 div id AS n"
    )
    frequent, rare = (
        [row.n for row in df.collect()] for df in split_by_frequency(counts_df, 50)
    )
    assert 40 <= len(frequent) <= 50
    assert len(frequent) + len(rare) == 399
    assert min(frequent) > max(rare)

"""Tests for token counts against full-text Viterbi segmentation and a unigram tokenizer."""

from __future__ import annotations

import random
from unittest import mock

import pytest
from pyspark.sql.functions import col
from tokenizers.models import Unigram

from quotelens.llm import queries
from quotelens.llm.token_counts import (
    SCORE_UNIT,
    PrefixTrie,
    UnigramVocabulary,
    count_tokens,
)
from quotelens.llm.vocabularies import resolve_tokenizer_path
from tests.llm.brute_force import best_segmentation
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_column_by_key,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary() -> UnigramVocabulary:
    return UnigramVocabulary.load(resolve_tokenizer_path(queries.PIECE_FILE))


def assert_token_counts(rows: dict, texts: dict, vocabulary: UnigramVocabulary) -> None:
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        prefixed_text = f" {text}" if text else ""
        n_tokens, score = best_segmentation(
            prefixed_text, vocabulary.scores, vocabulary.fallback
        )
        assert rows[doc_id].n_tokens == n_tokens
        assert rows[doc_id].log_probability == pytest.approx(score * SCORE_UNIT)


def test_token_counts_match_full_text_viterbi(session, small_data, vocabulary):
    texts = read_column_by_key(small_data, "documents", "doc_id", "text")
    assert_token_counts(
        collect_by_id(queries.token_counts(session, small_data)), texts, vocabulary
    )


def test_handles_edge_case_texts_with_few_broadcast_words(session, vocabulary):
    counts_df = count_tokens(
        with_conflicting_columns(documents(session, EDGE_CASE_TEXTS)),
        vocabulary,
        frequent_words=2,
    )
    assert_token_counts(
        collect_by_id(counts_df), dict(enumerate(EDGE_CASE_TEXTS)), vocabulary
    )


def test_counts_all_tokens_in_large_document(session, vocabulary):
    texts = [" ".join(["considerably long"] * n_repeats) for n_repeats in (1, 200_000)]
    rows = collect_by_id(count_tokens(documents(session, texts), vocabulary))
    assert rows[1].n_tokens == 200_000 * rows[0].n_tokens


def test_grouped_counts_include_duplicate_rows_and_nulls(session):
    vocab = UnigramVocabulary.from_log_probabilities(
        {" ab": -1, " a": -1, "b": -1, " ": -1}
    )
    docs = documents(session, ["ab ab", "ab ab", "abé", None], ids=[1, 1, None, 2])
    counts_df = count_tokens(
        docs.withColumn("word", col("doc_id") % 2), vocab, by=["word"]
    )
    actual = {row.word: (row.n_pre_tokens, row.n_tokens) for row in counts_df.collect()}
    assert actual == {1: (4, 4), None: (1, 3), 0: (0, 0)}
    assert count_tokens(docs.limit(0), vocab).collect() == []


def test_trie_token_counts_match_unigram_tokenizer():
    rng = random.Random(0)
    pieces = ("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(80))
    log_probs = {piece: -rng.uniform(2, 9) for piece in pieces}
    log_probs |= {"a": -4.1, "b": -4.3, "c": -4.7}
    trie = PrefixTrie(UnigramVocabulary.from_log_probabilities(log_probs))
    model = Unigram(list(log_probs.items()), unk_id=None, byte_fallback=False)
    for word in ("".join(rng.choices("abc", k=rng.randint(1, 90))) for _ in range(300)):
        assert trie.insert(word)[0] == len(model.tokenize(word))


def test_shared_prefix_is_scored_once(vocabulary):
    trie = PrefixTrie(vocabulary)
    with mock.patch.object(trie, "extend", wraps=trie.extend) as extend_spy:
        for word in (" token", " tokens", " tokenize", " token"):
            trie.insert(word)
    assert extend_spy.call_count == len(" token") + len("s") + len("ize")


@pytest.mark.parametrize("arrange", [sorted, list])
def test_level_order_batch_insert_matches_sequential_inserts(arrange):
    """Use synthetic pieces and words with many score ties and 1- to 4-byte UTF-8 characters."""
    rng = random.Random(0)
    alphabet = "aaabbb \0é€😀"
    pieces = ("".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(60))
    log_probs = {piece: -rng.randint(1, 4) for piece in pieces}
    trie = PrefixTrie(UnigramVocabulary.from_log_probabilities(log_probs))
    words = ["".join(rng.choices(alphabet, k=rng.randint(0, 70))) for _ in range(5000)]
    words = arrange([*words, "ab" * 500])
    with mock.patch.object(trie, "extend", wraps=trie.extend) as extend_spy:
        actual = list(zip(*trie.insert_all(words), strict=True))
    assert extend_spy.call_count == len("ab" * 500)
    assert actual == list(map(trie.insert, words))

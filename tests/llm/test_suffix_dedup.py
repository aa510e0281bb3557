"""Tests for exact substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelens.llm import queries
from quotelens.llm.suffix_dedup import SuffixSettings, remove_repeats
from quotelens.llm.suffixes import SuffixLayout, multikey_quicksort
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    read_column_by_key,
    with_conflicting_columns,
)


def test_passage_deduplication_matches_brute_force(session, medium_data):
    texts = read_column_by_key(medium_data, "documents", "doc_id", "text")
    expected = {}
    for doc_id, (spans, deduplicated) in remove_repeated_spans(texts, 50).items():
        n_bytes = len((texts[doc_id] or "").encode())
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected[doc_id] = (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            digest,
        )
    assert collect_by_id(queries.repeated_passages(session, medium_data)) == expected


@pytest.mark.parametrize(
    "layout",
    [SuffixSettings(50, bucket_suffixes=400, fan_out=5), SuffixSettings(17, 1500)],
)
def test_deduplicates_frequent_passages_across_buckets_and_routing_hops(
    session, layout
):
    rng = random.Random(4)
    passage = " ".join(generate_words(0, 30))
    texts = [*EDGE_CASE_TEXTS, "x" * 60, "\0" * 120, "\0" * 70 + "z", "and again " * 9]
    texts += [" ".join(generate_words(1, 12000))]
    texts += [texts[-1][60000:70000], passage[:49], passage[:50], *[passage] * 150]
    for _ in range(700):
        padding = ["".join(rng.choices("ab", k=rng.randint(0, 30))) for _ in range(2)]
        texts.append(passage[rng.randint(0, 40) : rng.randint(45, 110)].join(padding))
    ids = rng.sample(range(-5000, 5000), len(texts))
    rows = collect_by_id(remove_repeats(documents(session, texts, ids), layout))
    actual = {doc_id: (row.removed, row.kept) for doc_id, row in rows.items()}
    assert actual == remove_repeated_spans(
        dict(zip(ids, texts, strict=True)), layout.min_bytes
    )


def test_handles_duplicate_rows_and_null_ids(session):
    text = " ".join(generate_words(2, 20))
    docs = with_conflicting_columns(
        documents(session, [text] * 5, ids=[1, 1, None, 2, 2])
    )
    actual = Counter(
        (row.doc_id, row.kept, row.start) for row in remove_repeats(docs).collect()
    )
    text_bytes = text.encode()
    assert actual == {
        (1, text_bytes, "mine"): 2,
        (None, text_bytes, "mine"): 1,
        (2, b"", "mine"): 2,
    }


def test_span_removal_does_not_affect_other_texts_with_same_id(session):
    shared = "a" + " ".join(generate_words(2, 20))
    unrelated = "z" + " ".join(generate_words(3, 20))
    docs = documents(session, [shared, unrelated, shared, unrelated], ids=[1, 2, 2, 3])
    actual = [(row.doc_id, row.kept.decode()) for row in remove_repeats(docs).collect()]
    assert sorted(actual) == [(1, shared), (2, ""), (2, unrelated), (3, unrelated)]


def test_removes_duplicate_passage_at_end_of_large_document(session):
    unique_text = " ".join(generate_words(5, 500_000))
    passage = " ".join(generate_words(6, 30)).upper()
    rows = collect_by_id(
        remove_repeats(documents(session, [passage, unique_text + passage]))
    )
    assert rows[1].kept == unique_text.encode()


def test_empty_input_returns_no_rows(session):
    assert remove_repeats(documents(session, [])).collect() == []


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 0, 0, 0, 1, 255]), min_size=19, max_size=19))
)
def test_multikey_quicksort_sorts_lexicographically(rows):
    order = multikey_quicksort(np.array(rows, np.uint8).reshape(-1, 19))
    assert sorted(order) == list(range(len(rows)))
    assert [rows[i] for i in order] == sorted(rows)


def test_sparse_suffixes_cover_each_window_exactly_once():
    layout = SuffixLayout(50)
    text = " ".join(generate_words(3, 30000))
    records = layout.fields(
        np.concatenate(list(layout.extract(np.array([7]), pa.array([text]))))
    )
    n_windows = records["before"].astype(int) + records["after"] - 49
    assert records["start"].tolist() == [0, *np.cumsum(n_windows)[:-1]]
    assert n_windows.sum() == len(text.encode()) - 49
    assert n_windows.mean() > 20

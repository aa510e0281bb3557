"""Tests for the ORC token store: round trips, file layout and predicate pushdown."""

from __future__ import annotations

import struct
import zlib

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from quotelens.llm import queries
from quotelens.llm.token_store import StoreLayout, read_tokens, write_tokens
from quotelens.llm.vocabularies import (
    BpeVocabulary,
    CachingEncoder,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    read_column_by_key,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary() -> BpeVocabulary:
    return BpeVocabulary.load(resolve_tokenizer_path(queries.WORD_BPE_FILE))


def encode_all(vocabulary: BpeVocabulary, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_round_trip_preserves_tokens_and_document_order(
    session, small_data, vocabulary
):
    texts = dict(
        sorted(read_column_by_key(small_data, "documents", "doc_id", "text").items())
    )
    expected, start = {}, 0
    for doc_id, token_ids in zip(
        texts, encode_all(vocabulary, texts.values()), strict=True
    ):
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids) + 1}I", *token_ids, 2))
        expected[doc_id] = (doc_id, start, len(token_ids) + 1, checksum)
        start += len(token_ids) + 1
    assert collect_by_id(queries.stored_tokens(session, small_data)) == expected


@pytest.mark.parametrize("file_name", [queries.WORD_BPE_FILE, queries.BYTE_BPE_FILE])
def test_stores_edge_case_and_duplicate_rows(session, tmp_path, file_name):
    vocabulary = BpeVocabulary.load(resolve_tokenizer_path(file_name))
    texts = ["no id", *EDGE_CASE_TEXTS, "twice", "twice"]
    doc_ids = [None, *range(len(EDGE_CASE_TEXTS)), 99, 99]
    docs = with_conflicting_columns(documents(session, texts[::-1], doc_ids[::-1]))
    write_tokens(docs, str(tmp_path), vocabulary, end_id=7)
    rows = read_tokens(session, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == doc_ids
    assert [row.ids for row in rows] == [
        [*token_ids, 7] for token_ids in encode_all(vocabulary, texts)
    ]
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs, str(tmp_path), vocabulary, end_id=7)


def test_large_document_is_not_truncated(session, tmp_path, vocabulary):
    passage = " ".join(generate_words(0, 5000)) + " "
    write_tokens(
        documents(session, [passage * 100]), str(tmp_path), vocabulary, end_id=2
    )
    (row,) = read_tokens(session, str(tmp_path)).collect()
    assert row.ids == [*encode_all(vocabulary, [passage])[0] * 100, 2]


def test_empty_input_writes_empty_store(session, tmp_path, vocabulary):
    write_tokens(documents(session, []), str(tmp_path), vocabulary, end_id=2)
    assert read_tokens(session, str(tmp_path)).collect() == []


def test_full_cache_does_not_change_token_ids(vocabulary):
    encoder = CachingEncoder(vocabulary, cache_bytes=4000)
    for seed in (1, 2, 1, 3, 2):
        texts = [
            " ".join(generate_words(seed, 200)),
            "",
            *filter(None, EDGE_CASE_TEXTS),
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == encode_all(
            vocabulary, texts
        )


def test_lookups_skip_stripes_by_statistics_and_bloom_filters(
    session, tmp_path, vocabulary
):
    docs = session.range(60_000).selectExpr("2 * id AS doc_id", "'a few words' AS text")
    layout = StoreLayout(stripe_bytes=1024, bloom_false_positives=0.0001)
    write_tokens(docs, str(tmp_path), vocabulary, end_id=2, layout=layout)
    files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("tokens/*.orc"))]
    assert sum(file.nstripes for file in files) >= 30
    assert {(file.row_index_stride, file.file_version) for file in files} == {
        (1000, "0.12")
    }
    stored_ids = [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert stored_ids == list(range(0, 120_000, 2))

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        lookup_df = session.read.orc(f"{tmp_path}/tokens").filter(f"doc_id = {doc_id}")
        n_matched = len(lookup_df.collect())
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n_matched, scan.metrics().apply("numOutputRows").value()

    n_matched, n_scanned = count_matched_and_scanned_rows(70_500)
    assert n_matched == 1 and n_scanned <= 1000
    assert count_matched_and_scanned_rows(70_501) == (0, 0)

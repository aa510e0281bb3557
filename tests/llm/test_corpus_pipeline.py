"""Tests that validate each of the five corpus pipeline stages against its input."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from quotelens.llm.tables import read_input, stage
from quotelens.session import get_shared_dir
from quotelens.sources.filesystem import list_names
from tests.llm.brute_force import near_duplicate_classes, find_standard_pii_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_column_by_key,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(session, medium_data):
    docs = read_input(session, medium_data, "documents")
    edge_cases = documents(
        session, EDGE_CASE_TEXTS, ids=range(-len(EDGE_CASE_TEXTS), 0)
    )
    docs = docs.unionByName(edge_cases, allowMissingColumns=True).union(
        docs.filter("doc_id < 10")
    )
    tables = [with_conflicting_columns(docs)]
    for name, apply_stage in corpus_pipeline.STAGES:
        tables.append(stage(apply_stage(session, tables[-1], medium_data), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[1:-1])
    filtered, deduplicated, redacted, mixed, encoded = (
        table.collect() for table in tables[1:]
    )

    filtered_texts = {row.doc_id: row.text for row in filtered}
    labels = read_column_by_key(medium_data, "labels", "doc_id", "quality")
    n_correct = sum(
        (doc_id in filtered_texts) == label for doc_id, label in labels.items()
    )
    assert n_correct >= 0.98 * len(labels)

    cluster_ids = set(near_duplicate_classes(filtered_texts).values())
    assert sorted(row.doc_id for row in deduplicated) == sorted(cluster_ids)

    assert len(redacted) == len(deduplicated)
    for row in redacted:
        assert not find_standard_pii_spans(row.text or "")
        original_text = filtered_texts[row.doc_id]
        assert (row.text != original_text) == bool(
            find_standard_pii_spans(original_text or "")
        )

    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3

    digests = (
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        digests
    )


def test_empty_input_returns_empty_result_and_cleans_up(session, small_data, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        schema: pa.Schema = pq.read_schema(f"{small_data}/{name}")
        pq.write_table(schema.empty_table(), tmp_path / name)
    other_run_df = stage(session.range(3), "other")
    existing_names = set(list_names(session, get_shared_dir(session)))
    result = corpus_pipeline.run(session, str(tmp_path))
    new_prefixes = {
        name.split("-")[0]
        for name in set(list_names(session, get_shared_dir(session))) - existing_names
    }
    assert new_prefixes - {"rdd"} == {"tokenize"} and other_run_df.count() == 3
    assert result.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
    assert result.isEmpty()

"""Queries that run each operator with its default settings on a full input table.

Each query takes a Spark session and an input directory. When an operator outputs text or ids, the
query returns their counts and digests so that runs are cheap to compare. Queries that accept a
``model_dir`` load their classifier from it, and only train and save one if none exists.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quotelens.llm import bpe, katz, mixing, pii, quality, token_store
from quotelens.llm.arrays import list_column_to_numpy
from quotelens.llm.attention import AttentionModel
from quotelens.llm.embedding_dedup import duplicate_vectors
from quotelens.llm.neighbours import nearest_neighbours
from quotelens.llm.pii_candidates import KINDS
from quotelens.llm.pii_model import SpanModel
from quotelens.llm.suffix_dedup import remove_repeats
from quotelens.llm.tables import read_input, stage, text
from quotelens.llm.token_counts import UnigramVocabulary, count_tokens
from quotelens.llm.vocabularies import BpeVocabulary, resolve_tokenizer_path
from quotelens.llm.weighted_minhash import duplicate_classes
from quotelens.session import new_scratch_path
from quotelens.sources.filesystem import read_completion_marker

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"

END_OF_DOCUMENT_ID = 2


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    embeddings_df = read_input(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, k=20
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return duplicate_classes(read_input(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    vocabulary = BpeVocabulary.load(
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    digests_df = bpe.round_trip(
        read_input(spark, data_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return stage(digests_df, "round-trip")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation for a mix with weights 5, 2, 1 and three epochs."""
    return mixing.allocate_word_budget(
        read_input(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id", "size", "source_size", "target", "size * repeats AS taken", "repeats"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, at cosine >= 0.98."""
    return duplicate_vectors(read_input(spark, data_dir, "embeddings"))


def quality_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each document's quality with a model trained without the 25% holdout set."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score_quality(
        docs, trained_quality_model(docs, data_dir, model_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def trained_quality_model(
    docs: DataFrame, data_dir: str, model_dir: str | None = None
) -> AttentionModel:
    """Load the saved quality model, or train on ``docs`` and the labels outside the holdout set."""
    spark = docs.sparkSession
    path = f"{model_dir}/quality_model.json"
    if model_dir and read_completion_marker(spark, path):
        return quality.load_quality_model(spark, path)
    labels_df = read_input(spark, data_dir, "labels")
    model = quality.fit_quality_model(docs, labels_df.filter(~_is_held_out()))
    if model_dir:
        quality.save_quality_model(model, spark, path)
    return model


def trained_span_model(docs: DataFrame, model_dir: str | None = None) -> SpanModel:
    """Load the saved PII span model, or train on values injected into passages of ``docs``."""
    spark = docs.sparkSession
    path = f"{model_dir}/span_model.json"
    if model_dir and read_completion_marker(spark, path):
        return SpanModel.load(spark, path)
    model = pii.fit_default_model(docs)
    if model_dir:
        model.save(spark, path)
    return model


def personal_data(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List each document's PII spans, with counts and a digest of those flagged ``certain``."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    pii_df = pii.find_personal_data(docs, trained_span_model(docs, model_dir))

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.certain AND s.kind = '{kind}'))) AS n_{kind}"

    return pii_df.selectExpr(
        "doc_id",
        *map(count_spans, KINDS),
        f"sha2({format_spans('filter(spans, s -> s.certain)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a digest of the remainder."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", text())
    return remove_repeats(docs).selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's pre-token count, unigram token count and log probability."""
    vocabulary = UnigramVocabulary.load(
        resolve_tokenizer_path(PIECE_FILE, tokenizer_dir)
    )
    return count_tokens(read_input(spark, data_dir, "documents"), vocabulary)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token store and read back each document's offset, token count and checksum."""
    vocabulary = BpeVocabulary.load(
        resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    )
    path = output_dir or new_scratch_path(spark, "token-store")
    docs = read_input(spark, data_dir, "documents")
    token_store.write_tokens(docs, path, vocabulary, END_OF_DOCUMENT_ID)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return token_store.read_tokens(spark, path).mapInArrow(
        _replace_ids_by_checksum, schema
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model fitted with a 10% holdout."""
    is_training = expr("crc32(string(doc_id)) % 10 != 0")
    return katz.fit_and_score(
        read_input(spark, data_dir, "documents"), is_training
    ).selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 4 = 2")


def _replace_ids_by_checksum(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = list_column_to_numpy(batch["ids"])
        ids_int32 = ids.astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids_int32[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        yield batch.drop_columns(["ids"]).append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )

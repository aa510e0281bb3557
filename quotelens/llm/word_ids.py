"""Encode a corpus as blocks of word ids, with a vocabulary of all its words ranked by frequency.

Text is lowercased (A to Z only), split on ASCII whitespace and terminated with an ``END`` token.
Words are identified by a 64-bit hash. Each block deduplicates its words before they are shuffled
to the vocabulary shards, so a shard receives at most one entry per word and block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from quotelens.llm import arrays
from quotelens.llm.discounts import Unigrams
from quotelens.llm.ngrams import FIRST_WORD_ID, START_ID, UNKNOWN_ID
from quotelens.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Columns,
    Route,
    map_payloads,
    pack,
    build_message_table,
    merge_messages,
    unpack,
)
from quotelens.llm.tables import doc_id, stage, text
from quotelens.operators.ordering import with_running_total
from quotelens.session import scratch_scope

# End-of-document token. It is uppercase, so it cannot collide with a lowercased word.
END = "END"

_TOKENIZED_SCHEMA = (
    "place long, n_words long, doc_ids array<long>, parcel binary, words binary"
)
_WORD_COUNTS_SCHEMA = (
    "address long, parcel binary, counts array<long>, n_words array<long>"
)
_BLOCK_SCHEMA = "address long, n_entries long, doc_ids array<long>, parcel binary"


@dataclass(frozen=True)
class TaskSizes:
    """Target task sizes: about ``block_bytes`` of text per block, ``shard_entries`` per shard."""

    block_bytes: int = 8 << 20
    shard_entries: int = 600_000
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class Vocabulary:
    """A ``table`` of sorted word hashes and word ids per shard, plus the count of each id."""

    table: DataFrame
    route: Route
    unigrams: Unigrams


@dataclass(frozen=True)
class Corpus:
    """One row per block: ``address``, token count ``n_entries``, ``doc_ids``, packed ``Block``."""

    vocabulary: Vocabulary
    blocks: DataFrame
    route: Route


class Block(NamedTuple):
    """Dictionary-encoded tokens: ``codes`` index the sorted ``ids``, with ``START_ID`` first."""

    lengths: np.ndarray
    is_training: np.ndarray
    codes: np.ndarray
    ids: np.ndarray


def encode_corpus(
    docs: DataFrame,
    is_training: Column,
    sizes: TaskSizes,
    vocabulary: Vocabulary | None = None,
) -> Corpus:
    """Encode all documents with ``vocabulary``, by default built from the training documents."""
    flagged_docs = docs.select(
        doc_id(), text(), is_training.eqNullSafe(True).alias("is_training")
    )
    with scratch_scope(docs.sparkSession) as scope:
        tokenize = arrays.releasing_memory(
            lambda batches: _split(batches, sizes.block_bytes)
        )
        tokenized = flagged_docs.mapInArrow(tokenize, _TOKENIZED_SCHEMA).withColumn(
            "task", spark_partition_id()
        )
        tokenized = stage(tokenized, "word-blocks", large_rows=True)
        stats = tokenized.selectExpr(
            "max(task) + 1", "max(place) + 1", "sum(n_words)"
        ).first()
        n_tasks, max_blocks_per_task, n_word_entries = (value or 1 for value in stats)
        tokenized = tokenized.withColumn(
            "address", col("place") * n_tasks + col("task")
        )
        to_blocks = Route(n_tasks * max_blocks_per_task, sizes.fan_out)
        words = tokenized.selectExpr("address", "words AS parcel")
        if vocabulary is None:
            n_shards = math.ceil(n_word_entries / sizes.shard_entries)
            vocabulary = _build_vocabulary(words, Route(n_shards, sizes.fan_out))
            scope.keep(vocabulary.table)

        to_shards = vocabulary.route
        requests = to_shards.deliver(
            map_payloads(words, partial(_request_word_ids, to_shards), MESSAGE_SCHEMA)
        )
        shards = vocabulary.table.groupBy("address").cogroup(requests)
        responses = stage(
            shards.applyInArrow(partial(_lookup_word_ids, to_blocks), MESSAGE_SCHEMA),
            "word-ids",
        )
        cogrouped = (
            tokenized.drop("words")
            .groupBy("address")
            .cogroup(to_blocks.deliver(responses))
        )
        blocks = stage(
            cogrouped.applyInArrow(_encode_block, _BLOCK_SCHEMA),
            "id-blocks",
            large_rows=True,
        )
        return Corpus(vocabulary, scope.keep(blocks), to_blocks)


def _split(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block_index, batch in enumerate(arrays.rebatch(batches, "text", block_bytes)):
        texts = pc.ascii_lower(batch["text"]).cast(pa.string())
        terminated_texts = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(texts, END, " ")
        )
        tokens = pc.ascii_split_whitespace(terminated_texts)
        encoded = tokens.flatten().dictionary_encode()
        lengths = tokens.value_lengths().to_numpy()
        (data, offsets), codes = (
            arrays.binary_column_to_numpy(encoded.dictionary),
            encoded.indices.to_numpy(),
        )
        hashes = arrays.hash_words(data, offsets[:-1], np.diff(offsets)).view(np.int64)
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            codes[np.repeat(is_training, lengths)], minlength=len(hashes)
        )
        yield pa.record_batch(
            {
                "place": [block_index],
                "n_words": [len(hashes)],
                "doc_ids": arrays.build_list_column(batch["doc_id"], [0, len(batch)]),
                "parcel": [pack([lengths, is_training, codes])],
                "words": [pack([hashes, counts])],
            }
        )


def _build_vocabulary(words: DataFrame, route: Route) -> Vocabulary:
    """Assign consecutive ids within each (count, shard) group, so only the groups need ranking."""

    def send_counts(block: int, columns: Columns) -> pa.Table:
        hashes, counts = (column[columns[1] > 0] for column in columns)
        return route.send(block, hashes % route.n_addresses, [hashes, counts])

    messages = route.deliver(map_payloads(words, send_counts, MESSAGE_SCHEMA))
    word_counts = stage(
        messages.applyInArrow(_count_shard_words, _WORD_COUNTS_SCHEMA),
        "word-counts",
        large_rows=True,
    )
    groups = word_counts.selectExpr("address", "inline(arrays_zip(counts, n_words))")
    groups = groups.withColumn("rarity", -col("counts"))
    groups = with_running_total(groups, ["rarity", "address"], "n_words", "n_before")
    shards = word_counts.select("address", "parcel").groupBy("address")
    shards = shards.cogroup(groups.groupBy("address"))
    table = stage(
        shards.applyInArrow(_assign_word_ids, MESSAGE_SCHEMA),
        "vocabulary",
        large_rows=True,
    )
    histogram = (
        groups.groupBy("counts")
        .sum("n_words")
        .toArrow()
        .sort_by([("counts", "descending")])
    )
    return Vocabulary(
        table, route, Unigrams(*(column.to_numpy() for column in histogram.columns))
    )


def _count_shard_words(parcels: pa.Table) -> pa.Table:
    block_hashes, block_counts = merge_messages(parcels)
    hashes, inverse = np.unique(block_hashes, return_inverse=True)
    totals = np.bincount(inverse, block_counts).astype(np.int64)
    counts, n_words = np.unique(totals, return_counts=True)
    shard_columns = {
        "parcel": [pack([hashes, totals])],
        "counts": [counts],
        "n_words": [n_words],
    }
    return pa.table({"address": parcels["address"][:1]} | shard_columns)


def _assign_word_ids(shard: pa.Table, groups: pa.Table) -> pa.Table:
    (hashes, counts), groups = unpack(shard["parcel"][0]), groups.sort_by("rarity")
    ranks = arrays.concat_ranges(
        groups["n_before"].to_numpy(), groups["n_words"].to_numpy()
    )
    ids = np.empty_like(hashes)
    address = shard["address"][0].as_py()
    ids[np.argsort(-counts, kind="stable")] = FIRST_WORD_ID + ranks
    return build_message_table([(address, address, [hashes, ids])])


def _request_word_ids(route: Route, block: int, columns: Columns) -> pa.Table:
    hashes = columns[0]
    requests = [np.full(len(hashes), block), np.arange(len(hashes)), hashes]
    return route.send(block, hashes % route.n_addresses, requests)


def _lookup_word_ids(to_blocks: Route, shard: pa.Table, requests: pa.Table) -> pa.Table:
    if not shard.num_rows or not requests.num_rows:
        return build_message_table([])
    (hashes, ids), (blocks, codes, lookup_keys) = unpack(
        shard["parcel"][0]
    ), merge_messages(requests)
    indices = np.searchsorted(hashes[:-1], lookup_keys)
    is_known = hashes[indices] == lookup_keys
    responses = [codes[is_known], ids[indices[is_known]]]
    return to_blocks.send(shard["address"][0].as_py(), blocks[is_known], responses)


def _encode_block(tokens: pa.Table, answers: pa.Table) -> pa.Table:
    lengths, is_training, codes = unpack(tokens["parcel"][0])
    word_ids = np.full(tokens["n_words"][0].as_py(), UNKNOWN_ID)
    if answers.num_rows:
        word_ids.put(*merge_messages(answers))
    ids, inverse = np.unique(np.append(word_ids, START_ID), return_inverse=True)
    payload = pack(Block(lengths, is_training, inverse.take(codes), ids))
    columns = [tokens["address"], [len(codes)], tokens["doc_ids"], [payload]]
    return pa.table(columns, ["address", "n_entries", "doc_ids", "parcel"])

"""Byte-level BPE encoding and decoding using lookup tables of distinct words and token pieces.

Spark splits the texts into words, and each distinct word in the corpus is encoded once. Token ids
are joined back by position, using a broadcast for frequent words and a shuffle join for rare
words. During the rare-word join, each document is represented by its words' frequency ranks, at
about a quarter of its original size. The full text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
)

from quotelens.llm.arrays import (
    build_list_column,
    list_offsets,
    encode_varints,
    iter_chunk_ranges,
    rebatch,
    release_memory,
    releasing_memory,
    decode_varints,
)
from quotelens.llm.tables import doc_id, row_key, stage, text
from quotelens.llm.vocabularies import TOKEN_IDS_TYPE, BpeVocabulary, Encoder
from quotelens.llm.word_table import FREQUENT_WORDS, count_words, split_by_frequency

# A word is optional whitespace plus either a run of letters followed by an ASCII character below
# "A", or everything up to the next whitespace. These are pre-token boundaries regardless of the
# tokenizer's Unicode version, and the tokenizer handles any further splits within a word.
WORD_PATTERN = r"(?U)\s*+(?:\p{L}++(?=[\x00-\x40])|\S++)|\s++"

_JOIN_KEYS = ["key_id", "key_hash"]
_WORDS_PER_BATCH = 1 << 19
_ENCODED_SCHEMA = "doc_id long, ids array<int>"

_ArrowMapFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def encode(
    docs: DataFrame, vocabulary: BpeVocabulary, frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Encode each row as ``(doc_id, ids)``, matching the tokenizer without added special tokens.

    Null or empty text has no tokens. Special tokens that appear literally in the text map to their
    ids. Each input row produces one output row, even if its id is null or duplicated.
    ``frequent_words`` limits the broadcast size and does not affect the result.

    Texts are never truncated. A task holds a text's words in memory, at about four times its size.
    """
    joined_df, expand_ranks = _join_words(docs, vocabulary, frequent_words)
    return joined_df.mapInArrow(releasing_memory(expand_ranks), _ENCODED_SCHEMA)


def decode(encoded_df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, including special tokens.

    The id-to-piece lookup table is only as large as the vocabulary, so it is sent to every task
    and hash-joined to whole id columns. This avoids both an explode and a shuffle. As in the
    tokenizer, unknown ids are skipped and invalid UTF-8 bytes are replaced with U+FFFD. Null ids
    are also skipped, and a null list decodes to an empty string.
    """
    vocabulary.require_byte_level()
    pieces = vocabulary.pieces()

    @arrow_udf("string")
    @releasing_memory
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start, end in iter_chunk_ranges(list_offsets(ids), _WORDS_PER_BATCH):
                yield _decode_token_ids(ids[start:end], pieces)

    return encoded_df.withColumn("decoded", decode_udf("ids"))


def round_trip(
    docs: DataFrame, vocabulary: BpeVocabulary, frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Return ``(doc_id, ids, decoded)``, matching ``decode(encode(docs))`` including edge cases.

    Both steps run in one Python worker per task. Calling them separately requires two workers and
    sends all token ids to the JVM and back in between.
    """
    joined_df, expand_ranks = _join_words(docs, vocabulary, frequent_words)
    pieces = vocabulary.pieces()

    @releasing_memory
    def expand_and_decode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in expand_ranks(batches):
            yield batch.append_column(
                "decoded", _decode_token_ids(batch["ids"], pieces)
            )

    return joined_df.mapInArrow(expand_and_decode, f"{_ENCODED_SCHEMA}, decoded string")


def _join_words(
    docs: DataFrame, vocabulary: BpeVocabulary, frequent_words: int
) -> tuple[DataFrame, _ArrowMapFunction]:
    """Return each row's word ranks and rare-word ids, plus a function mapping them to token ids."""
    vocabulary.require_byte_level()
    words = regexp_extract_all(text(), lit(WORD_PATTERN), 0)
    encoded_words_df = stage(
        _encode_words(count_words(docs, words), vocabulary), "words"
    )
    frequent_df, rare_df = split_by_frequency(encoded_words_df, frequent_words)
    broadcast_words, broadcast_ids = _broadcast_frequent_words(frequent_df)
    release_memory()
    doc_words_df = docs.select(doc_id(), *row_key(), words.alias("words"))
    ranks_df = stage(
        _replace_words_with_ranks(doc_words_df, broadcast_words), "outlines"
    )
    rare_positions_df = ranks_df.select(
        *_JOIN_KEYS, posexplode("rare_words").alias("position", "word")
    )
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    rare_ids_df = (
        rare_positions_df.join(rare_df, "word")
        .groupBy(*_JOIN_KEYS)
        .agg(ordered_ids.alias("rare_ids"))
    )
    joined_df = ranks_df.drop("rare_words").join(
        stage(rare_ids_df, "rare-ids"), _JOIN_KEYS, "left"
    )
    return joined_df.select("doc_id", "ranks", "rare_ids"), _make_rank_expander(
        broadcast_ids
    )


def _decode_token_ids(ids: pa.Array, pieces: pa.Table) -> pa.Array:
    piece_indices = pc.index_in(ids.flatten(), value_set=pieces["id"])
    token_bytes = pieces["piece"].take(piece_indices).fill_null(b"").combine_chunks()
    row_bytes = pc.binary_join(
        build_list_column(token_bytes, list_offsets(ids)), b""
    ).to_pylist()
    return pa.array([data.decode(errors="replace") for data in row_bytes], pa.string())


class _BroadcastColumn:
    """A broadcast column, stored compressed on executors and decompressed only by running tasks."""

    def __init__(self, spark: SparkSession, column: pa.ChunkedArray) -> None:
        table = pa.table([column], ["value"])
        sink = pa.BufferOutputStream()
        pq.write_table(table, sink, compression="zstd")
        self._packed = spark.sparkContext.broadcast(sink.getvalue().to_pybytes())

    def unpack(self) -> pa.Array:
        """Decompress and return the column in its original order."""
        parquet_file = pq.ParquetFile(pa.BufferReader(self._packed.value))
        return parquet_file.read(use_threads=False)["value"].combine_chunks()


def _broadcast_frequent_words(frequent_df: DataFrame) -> list[_BroadcastColumn]:
    ranked_words = frequent_df.toArrow().sort_by([("n", "descending")])
    return [
        _BroadcastColumn(frequent_df.sparkSession, ranked_words[name])
        for name in ("word", "ids")
    ]


def _encode_words(word_counts_df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    @releasing_memory
    def add_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            yield batch.append_column("ids", encoder.encode(batch["word"]))

    return word_counts_df.mapInArrow(
        add_token_ids, "word string, n long, ids array<int>"
    )


def _replace_words_with_ranks(
    doc_words_df: DataFrame, broadcast_words: _BroadcastColumn
) -> DataFrame:
    """Replace ``words`` with varint-encoded ``ranks``, using 0 for each entry in ``rare_words``."""

    @releasing_memory
    def rank_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_by_rank = broadcast_words.unpack()
        for batch in batches:
            words = batch["words"].flatten()
            offsets = list_offsets(batch["words"])
            lookup_indices = pc.index_in(words, value_set=words_by_rank)
            for start, end in iter_chunk_ranges(offsets, _WORDS_PER_BATCH):
                word_slice = slice(offsets[start], offsets[end])
                chunk_offsets = offsets[start : end + 1]
                ranks = lookup_indices[word_slice].fill_null(-1).to_numpy() + 1
                rare_indices = np.flatnonzero(ranks == 0) + word_slice.start
                rare_words = build_list_column(
                    words.take(rare_indices),
                    np.searchsorted(rare_indices, chunk_offsets),
                )
                chunk = batch.drop_columns(["words"])[start:end]
                chunk = chunk.append_column(
                    "ranks", encode_varints(ranks, chunk_offsets - word_slice.start)
                )
                yield chunk.append_column("rare_words", rare_words)

    schema = "doc_id long, key_id long, key_hash long, ranks binary, rare_words array<string>"
    return doc_words_df.mapInArrow(rank_words, schema)


def _make_rank_expander(broadcast_ids: _BroadcastColumn) -> _ArrowMapFunction:
    def expand_ranks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_by_rank = broadcast_ids.unpack().cast(TOKEN_IDS_TYPE)
        for batch in rebatch(batches, "ranks", _WORDS_PER_BATCH):
            ranks, offsets = decode_varints(batch["ranks"])
            is_rare = ranks == 0
            frequent_ids = ids_by_rank.take(ranks[~is_rare] - 1)
            combined_ids = pa.concat_arrays(
                [frequent_ids, batch["rare_ids"].flatten().cast(TOKEN_IDS_TYPE)]
            )
            positions = np.where(
                is_rare, len(frequent_ids) + np.cumsum(is_rare), np.cumsum(~is_rare)
            )
            ids_per_word = combined_ids.take(positions - 1)
            ids = build_list_column(
                ids_per_word.flatten(), ids_per_word.offsets.to_numpy()[offsets]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return expand_ranks

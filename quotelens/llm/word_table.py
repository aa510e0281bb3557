"""Count the distinct words of a corpus and split them for a skew-free join back to the text."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
)

# Limits on the number and byte size of broadcast words.
FREQUENT_WORDS = 1 << 20
_BYTES_PER_FREQUENT_WORD = 16
_MAX_FREQUENT_WORD_LENGTH = 4096

_LEVELS_PER_DOUBLING = 8


def count_words(docs: DataFrame, words: Column) -> DataFrame:
    """Return ``(word, n)`` counts for each distinct element of the array column ``words``."""
    return (
        docs.select(explode(words).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )


def split_by_frequency(
    word_counts: DataFrame, max_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table with ``word`` and ``n`` columns into frequent and rare words.

    Frequent words are capped at ``max_words`` rows and ``16 * max_words`` bytes, so they can be
    broadcast. They include every hot key, so shuffling by the rare words is not skewed.
    The threshold comes from a log-scale histogram of the counts, which has at most 512 rows.
    """
    n_bytes = octet_length("word")
    bucket = floor(_LEVELS_PER_DOUBLING * log2("n"))
    is_eligible = (col("n") > 1) & (n_bytes <= _MAX_FREQUENT_WORD_LENGTH)
    bucket_size = F.sum(greatest(n_bytes / _BYTES_PER_FREQUENT_WORD, lit(1.0)))
    histogram = sorted(
        word_counts.filter(is_eligible).groupBy(bucket).agg(bucket_size).collect(),
        reverse=True,
    )
    cumulative_sizes = accumulate(size for _, size in histogram)
    buckets = zip((row[0] for row in histogram), cumulative_sizes, strict=True)
    buckets_over_limit = (
        bucket_id for bucket_id, total in buckets if total > max_words
    )
    is_frequent = is_eligible & (bucket > next(buckets_over_limit, -1))
    return word_counts.filter(is_frequent), word_counts.filter(~is_frequent)

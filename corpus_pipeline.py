"""Pipeline from raw documents to token ids: filter, deduplicate, redact, mix and tokenize.

Each stage takes a session, the previous stage's output and the input directory. All stages except
the last preserve the input columns, regardless of name, and pass null values through. Texts are
never truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from quotelens.llm import bpe, mixing, pii, quality, weighted_minhash
from quotelens.llm.queries import (
    BYTE_BPE_FILE,
    trained_quality_model,
    trained_span_model,
)
from quotelens.llm.tables import read_input, stage
from quotelens.llm.vocabularies import BpeVocabulary, resolve_tokenizer_path
from quotelens.session import scratch_scope

# Config key for the directory that caches both classifiers, so later runs can skip training.
MODEL_DIR_SETTING = "spark.quotelens.corpusModelDir"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Scores depend only on the text, so duplicates get the same outcome regardless of id. Rows that
    score exactly at the threshold are kept. If there are no labels, no rows are dropped.
    """
    model = trained_quality_model(docs, sf_dir, spark.conf.get(MODEL_DIR_SETTING, None))
    return quality.drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows collapse to one, as do all null and empty texts. Rows with a null id are kept.
    """
    return weighted_minhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute the length of the modified texts.

    All rows are kept, including duplicates and rows with a null id. Null texts remain null.
    """
    model = trained_span_model(docs, spark.conf.get(MODEL_DIR_SETTING, None))
    return pii.redact(
        docs, model, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their id.

    Null is treated as a separate source, and duplicate rows each count towards their source's size.
    """
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a hash of the decoded text for round-trip validation.

    Emits one row per input row, even for duplicates and null ids. Null or empty text has no tokens.
    """
    vocabulary = BpeVocabulary.load(resolve_tokenizer_path(BYTE_BPE_FILE))
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    A stage's input and scratch tables are cleaned up after its output is written, so only the final
    output is retained.
    """
    return _run_first_stages(spark, sf_dir, len(STAGES))


def _run_first_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    if not n_stages:
        return read_input(spark, sf_dir, "documents")
    stage_name, apply_stage = STAGES[n_stages - 1]
    with scratch_scope(spark) as scope:
        docs = _run_first_stages(spark, sf_dir, n_stages - 1)
        return scope.keep(stage(apply_stage(spark, docs, sf_dir), stage_name))

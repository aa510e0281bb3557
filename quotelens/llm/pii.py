"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

High-recall generators produce candidate spans, which may overlap. A span in a standard format that
passes validation is marked ``certain``. Boosted trees classify the rest by format and context:
spelled-out addresses, national phone numbers, card numbers with unusual separators, and
concatenated values. Everything, including tree inference, uses built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    desc,
    expr,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from quotelens.llm.pii_candidates import KINDS, generate_candidates
from quotelens.llm.pii_examples import generate_annotated_sentences
from quotelens.llm.pii_model import SpanModel, SpanModelSettings, fit_span_model
from quotelens.llm.spans import replace_spans, merge_spans
from quotelens.llm.tables import (
    freeing_scratch,
    packed_row,
    row_key,
    stage,
    text,
    unpack_row,
)
from quotelens.operators.joins import broadcast_if_small

_JOIN_KEYS = ["key_id", "key_hash"]


def fit_default_model(
    docs: DataFrame,
    n_sentences: int = 12_000,
    settings: SpanModelSettings = SpanModelSettings(),
) -> SpanModel:
    """Train on synthetic PII injected into passages of ``docs``, and calibrate on held-out formats.

    If annotated documents are available, use ``fit_span_model`` instead.
    """
    sentences = generate_annotated_sentences(docs, n_sentences, settings.seed)
    return fit_span_model(sentences, settings, hold_out_by="format")


@freeing_scratch
def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column with each PII span's ``kind``, ``start``, ``end`` and ``certain``.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then by kind in
    ``KINDS`` order. All ``certain`` spans are included; a span accepted by the model is dropped if
    another detected span contains it. Null or empty texts have no spans. Each input row produces
    one output row, even if its id is null or duplicated. Texts of any length are scanned in full,
    and the task holds one copy of the text for each generator that finds a match.
    """
    kind_order = array_position(lit(list(KINDS)), col("kind")).alias("place")
    sorted_spans = sort_array(
        collect_list(struct("start", kind_order, "end", "kind", "certain"))
    )
    findings_by_doc = (
        _detect_pii_spans(docs, model)
        .groupBy(*_JOIN_KEYS)
        .agg(sorted_spans.alias("found"))
    )
    spans_expr = """transform(nvl(found, array()), span -> named_struct(
        'kind', span.kind, 'start', span.start, 'end', span.end, 'certain', span.certain))"""
    return unpack_row(_join_findings(docs, findings_by_doc), spans=expr(spans_expr))


@freeing_scratch
def redact(
    docs: DataFrame, model: SpanModel, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in ``docs`` with a placeholder for its kind, such as ``[EMAIL]``.

    Adjacent or overlapping spans are merged into one placeholder with the first span's kind. If
    ``length_column`` is given, it is updated with the character count of each redacted text. Rows
    without PII, including those with null text, are unchanged, and no rows are added or dropped.
    """
    detected = _detect_pii_spans(docs, model)
    spans = detected.selectExpr(
        *_JOIN_KEYS, "kind", "byte_start AS start", "byte_end AS end"
    )
    replacements = merge_spans(spans, _JOIN_KEYS, expr("concat('[', upper(kind), ']')"))
    redacted = replace_spans(col("row.text").cast("string"), col("cuts")).cast("string")
    updates = {"text": col("redacted")}
    if length_column:
        new_length = length("redacted").cast(docs.schema[length_column].dataType)
        old_length = col("row")[length_column]
        updates[length_column.lower()] = when(isnull("cuts"), old_length).otherwise(
            new_length
        )
    return unpack_row(
        _join_findings(docs, replacements).withColumn("redacted", redacted), **updates
    )


def _detect_pii_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    candidates = stage(
        generate_candidates(docs.select(*row_key(), text()), _JOIN_KEYS), "proposals"
    )
    accepted = candidates.filter(col("certain") | model.accepts()).drop("features")
    order_cols = ["start", desc("end"), desc("certain"), "kind"]
    span_window = Window.partitionBy(*_JOIN_KEYS).orderBy(*order_cols)
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return accepted.withColumn("reach", max_prev_end).filter(
        "certain OR end > nvl(reach, 0)"
    )


def _join_findings(docs: DataFrame, findings_by_doc: DataFrame) -> DataFrame:
    findings = broadcast_if_small(stage(findings_by_doc, "findings"))
    return docs.select(packed_row(), *row_key()).join(findings, _JOIN_KEYS, "left")

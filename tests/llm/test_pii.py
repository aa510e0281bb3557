"""Tests for PII detection: standard formats against reference regexes, the GBT model on unseen text.

All addresses and numbers in this file are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import crc32, expr, lit

from quotelens.functions.frames import create_literal_table
from quotelens.llm import pii, queries
from quotelens.llm.pii_candidates import KINDS, generate_candidates
from quotelens.llm.pii_examples import generate_annotated_sentences
from quotelens.llm.pii_model import calibrate, fit_span_model, trees_as_sql
from quotelens.llm.tables import read_input, stage
from tests.llm import sentences
from tests.llm.brute_force import find_standard_pii_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_column_by_key,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def corpus(session, small_data):
    return read_input(session, small_data, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return pii.fit_default_model(corpus)


def test_pii_detection_matches_brute_force_without_python_udfs(
    session, medium_data, plans
):
    result_df = queries.personal_data(session, medium_data)
    rows = collect_by_id(result_df)
    texts = read_column_by_key(medium_data, "documents", "doc_id", "text")
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans, row = find_standard_pii_spans(text or ""), rows[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert Counter({kind: row[f"n_{kind}"] for kind in KINDS}) == Counter(
            s[0] for s in spans
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert spans or row.spans == ""
    assert len(plans) > 1 and not re.search("Python|Pandas|Arrow", "".join(plans))


def test_standard_format_spans_match_brute_force_on_edge_cases(session, model):
    rng = random.Random(0)
    parts = [*"0159.. --+(@_é😀\x01\n", "a.b", "@x.y", "255", "256", "+49 "]
    parts += ["4111 1111 1111 1111", "1.2.3.4"]
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "0001.2.3.4.5.6.7.8"]
    texts += [
        "many words " * 300_000 + "a@b.cc",
        "7" * 3000,
        "1 " * 20000,
        "a@b" + ".c" * 9000,
    ]
    texts += ["".join(rng.choices(parts, k=20)) for _ in range(500)]
    rows = collect_by_id(pii.find_personal_data(documents(session, texts), model))
    for doc_id, text in enumerate(texts):
        actual = [
            (span.kind, span.start, span.end)
            for span in rows[doc_id].spans
            if span.certain
        ]
        assert actual == find_standard_pii_spans(text or ""), text


def precision_and_recall(predictions_df) -> tuple[float, float]:
    """Return precision and recall over sentences without a standard-format (`certain`) match.

    A labelled span is a true positive only if a predicted span covers it entirely.
    """
    rows = [
        row
        for row in predictions_df.collect()
        if not any(span.certain for span in row.spans)
    ]
    true_pos = sum(
        any(
            span.start <= true_span.start and span.end >= true_span.end
            for span in row.spans
        )
        for row in rows
        for true_span in row.truth
    )
    false_pos = sum(bool(row.spans) and not row.truth for row in rows)
    return true_pos / (true_pos + false_pos), true_pos / sum(
        len(row.truth) for row in rows
    )


def test_model_precision_and_recall_on_unseen_sentences(corpus, model):
    test_df = generate_annotated_sentences(corpus, 1500, seed=99).withColumnRenamed(
        "spans", "truth"
    )
    precision, recall = precision_and_recall(pii.find_personal_data(test_df, model))
    assert precision >= 0.95 and recall >= 0.9


def test_model_generalizes_to_formats_unseen_in_training_and_calibration(
    corpus, record_property
):
    is_held_out = crc32("format") % 5 == 0
    train_df = generate_annotated_sentences(corpus, 12_000, 0).where(~is_held_out)
    model = fit_span_model(train_df, hold_out_by="format")
    test_df = generate_annotated_sentences(corpus, 6000, 99).where(is_held_out)
    test_df = test_df.withColumnRenamed("spans", "truth")
    metrics = precision_and_recall(pii.find_personal_data(test_df, model))
    record_property("precision_and_recall", metrics)
    assert min(metrics) >= 0.9


def test_model_precision_and_recall_on_handwritten_sentences(
    session, model, record_property
):
    rows = [(text, []) for text in sentences.NON_PII_SENTENCES]
    for annotated in sentences.PII_SENTENCES:
        rows.append(
            (
                re.sub("[«»]", "", annotated),
                [(annotated.index("«"), annotated.index("»") - 1)],
            )
        )
    df = create_literal_table(
        session, rows, "text string, truth array<struct<start: int, end: int>>"
    )
    predictions_df = pii.find_personal_data(df.withColumn("doc_id", lit(1)), model)
    metrics = precision_and_recall(predictions_df)
    record_property("precision_and_recall", metrics)
    assert min(metrics) >= 0.9


def test_model_adds_only_accepted_candidates_that_are_not_nested(session, model):
    texts = [
        re.sub("[«»]", "", text)
        for text in sentences.PII_SENTENCES + sentences.NON_PII_SENTENCES
    ]
    docs = documents(session, [*texts, " ".join(texts)])
    candidates_df = stage(generate_candidates(docs, ["doc_id"]), "proposals")
    candidates_df = candidates_df.withColumn("score", expr(model.score_sql))
    accepted = {
        (row.doc_id, row.start, row.end, row.certain)
        for row in candidates_df.collect()
        if row.certain or row.score >= model.thresholds[row.kind]
    }
    expected = {
        (doc_id, start, end)
        for doc_id, start, end, certain in accepted
        if certain
        or sum(n == doc_id and a <= start and end <= b for n, a, b, _ in accepted) == 1
    }
    rows = pii.find_personal_data(docs, model).collect()
    assert {
        (row.doc_id, span.start, span.end) for row in rows for span in row.spans
    } == expected


def test_saved_model_is_loaded_without_retraining(session, model, tmp_path):
    model.save(session, f"{tmp_path}/span_model.json")
    assert queries.trained_span_model(session.range(0), str(tmp_path)) == model


def test_redaction_replaces_only_detected_spans(session, model):
    cases = {
        "Écris à ann@example.org, 😀 or 10.0.0.7.": "Écris à [EMAIL], 😀 or [IP].",
        "ask jo.doe [at] example [dot] com today": "ask [EMAIL] today",
        "Please call (212) 555-0187 soon": "Please call [PHONE] soon",
        "so +1 (208) 555-0177 4111111111111111 then": "so [PHONE] [CARD] then",
        "phone: 2125550187": "phone: [PHONE]",
    }
    non_pii_texts = [
        None,
        "",
        "order 2125550187",
        "at 12:30:45, version 2.0, hash 9f81234567890ab",
    ]
    texts = [*cases, *cases, *non_pii_texts]
    docs = with_conflicting_columns(
        documents(session, texts, ids=[None, 1, 1, 2, 3] * 2 + [4, 5, 6, 7])
    )
    docs = docs.withColumn("n_chars", lit(-1))
    redacted_df = pii.redact(docs, model, length_column="n_chars")
    assert redacted_df.dtypes == docs.dtypes
    expected = [(text, len(text)) for text in cases.values()] * 2
    expected += [(text, -1) for text in non_pii_texts]
    assert Counter((row.text, row.n_chars) for row in redacted_df.collect()) == Counter(
        expected
    )


def test_redacting_empty_input_returns_no_rows(session, model):
    assert pii.redact(documents(session, []), model).collect() == []


def test_generated_sql_matches_gbt_raw_predictions(session):
    df = session.range(0, 300, 1, 2).selectExpr(
        "array(id % 7 - 3.5d, id / 1e9) AS features",
        "double(id % 7 > 3 OR id > 250) AS label",
    )
    df = df.withColumn("vector", array_to_vector("features"))
    gbt_model = GBTClassifier(featuresCol="vector", maxIter=3, maxDepth=2).fit(df)
    score_diff = vector_to_array("rawPrediction")[1] - expr(trees_as_sql(gbt_model))
    diff_df = gbt_model.transform(df).select(score_diff)
    assert max(abs(row[0]) for row in diff_df.collect()) < 1e-12


def test_calibration_sets_threshold_before_precision_drops_below_target(session):
    rows = [("ip", 3.0, 1.0)] * 9 + [
        ("ip", 3.0, 0.0),
        ("ip", 2.0, 1.0),
        ("ip", 1.0, 0.0),
    ]
    rows += [("ip", 0.0, 1.0), ("card", 5.0, 0.0)]
    scored_df = create_literal_table(
        session, rows, "kind string, score double, label double"
    )
    assert calibrate(scored_df, precision=0.8) == {"ip": 1.5}

"""Tests for source mixing against a reference water-filling implementation."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quotelens.functions.frames import create_literal_table
from quotelens.llm import queries
from quotelens.llm.mixing import MixSettings, allocate_word_budget, mix, water_fill
from tests.llm.brute_force import allocate_capped_budget
from tests.llm.corpora import (
    collect_by_id,
    read_column_by_key,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


def assert_valid_mix(rows: dict, texts: dict, sources: dict) -> None:
    """Check the sizes, targets and repeat counts of a mix built with the default settings."""
    sizes = {
        n: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for n, text in texts.items()
    }
    sorted_sources = sorted(
        set(sources.values()), key=lambda source: (source is None, source)
    )
    totals = {
        s: sum(sizes[n] for n in sizes if sources[n] == s) for s in sorted_sources
    }
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    assert {doc_id: row.size for doc_id, row in rows.items()} == sizes
    for source, target in allocate_capped_budget(
        totals, weights, sum(sizes.values()), 3
    ).items():
        source_rows = [row for row in rows.values() if sources[row.doc_id] == source]
        assert {row.source_size for row in source_rows} == {totals[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        sampled_words = sum(row.size * row.repeats for row in source_rows)
        assert (
            abs(sampled_words - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        repeats = {row.repeats for row in source_rows}
        assert max(repeats) <= 3 and max(repeats) - min(repeats) <= 1


def test_source_mix_meets_targets_without_python_udfs(session, medium_data, plans):
    mixed_df = queries.source_mix(session, medium_data)
    rows = collect_by_id(mixed_df)
    assert all(row.taken == row.size * row.repeats for row in rows.values())
    assert_valid_mix(
        rows,
        *(
            read_column_by_key(medium_data, "documents", "doc_id", c)
            for c in ("text", "source")
        ),
    )
    assert len(plans) > 1 and not re.search("Python|Pandas|Arrow", "".join(plans))


def test_allocation_is_order_independent_for_skewed_empty_and_null_sources(
    session, spark_at_scale
):
    rng = random.Random(0)
    names = ["hot"] * 600 + [None] * 150 + ["", "Z", "é", "￿", "😀"] * 20 + ["a-tiny"]
    rows = [(n, "w w\t" * rng.randint(0, 40), source) for n, source in enumerate(names)]
    rows += [(-1, None, "wordless"), (-2, " \n", "wordless"), (-3, None, "hot")]
    allocation = collect_by_id(
        allocate_word_budget(create_literal_table(session, rows, SCHEMA))
    )
    assert_valid_mix(
        allocation, {row[0]: row[1] for row in rows}, {row[0]: row[2] for row in rows}
    )
    reordered_df = create_literal_table(spark_at_scale, rows[::-1], SCHEMA).repartition(
        3
    )
    assert collect_by_id(allocate_word_budget(reordered_df)) == allocation


def test_clamping_one_source_can_push_the_next_over_its_cap(session):
    rows = [(10, 5.0), (50, 2.0), (1000, 1.0), (70, 0.0)]
    sources = create_literal_table(session, rows, "source_size long, weight double")
    assert [row.target for row in water_fill(sources, 300, 2).collect()] == [
        20,
        100,
        180,
        0,
    ]
    assert [row.target for row in water_fill(sources, 9000, 2).collect()] == [
        20,
        100,
        2000,
        0,
    ]


def test_mix_resamples_full_rows_using_explicit_source_weights(session):
    rows = [(1, "a b", "rare")] * 2 + [
        (None, "c d e f", None),
        (3, "g " * 8, "left out"),
    ]
    docs = with_conflicting_columns(create_literal_table(session, rows, SCHEMA))
    mixed_df = mix(docs, MixSettings({"rare": 3, None: 1}))
    assert mixed_df.dtypes == docs.dtypes
    row_counts = Counter((row.doc_id, row.size) for row in mixed_df.collect())
    assert row_counts == {(1, "mine"): 6, (None, "mine"): 1}


def test_counts_all_words_in_large_document(session):
    (row,) = allocate_word_budget(
        create_literal_table(session, [(1, "a word " * 500_000, "books")], SCHEMA)
    ).collect()
    assert (row.size, row.repeats) == (1_000_000, 1)


def test_empty_input_returns_no_rows(session):
    assert mix(create_literal_table(session, [], SCHEMA)).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixSettings({"web": -1})

"""Tests for array helpers, connected components, tiling, salted joins and span replacement."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from quotelens.functions.frames import create_literal_table
from quotelens.llm import arrays
from quotelens.llm.components import connected_components, find_local_components
from quotelens.llm.spans import replace_spans, merge_spans
from quotelens.llm.tables import salted_join
from quotelens.llm.tiles import assign_tile_pairs
from tests.llm.brute_force import smallest_reachable

hypothesis_settings = settings(database=None, deadline=None)


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300))))
def test_varints_round_trip(lists):
    offsets = arrays.lengths_to_offsets(
        np.array([len(numbers) for numbers in lists], int)
    )
    flat = np.array([number for numbers in lists for number in numbers], np.int64)
    numbers, decoded_offsets = arrays.decode_varints(
        arrays.encode_varints(flat, offsets)
    )
    assert (numbers.tolist(), decoded_offsets.tolist()) == (
        flat.tolist(),
        offsets.tolist(),
    )


@hypothesis_settings
@given(st.lists(st.text("ab\0 ", max_size=40)))
def test_word_hashes_match_iff_words_are_equal(texts):
    data, offsets = arrays.binary_column_to_numpy(pa.array(texts, pa.string()))
    hashes = arrays.hash_words(
        data, *arrays.find_words(data != ord(" "), offsets)
    ).tolist()
    words = [word for text in texts for word in text.split(" ") if word]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_local_components_match_reference(edges):
    ids, roots = find_local_components(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(ids, roots, strict=True)) == smallest_reachable(ids.tolist(), edges)


def test_connected_components_handles_shuffled_chain_star_and_self_loops(session):
    chain = random.Random(1).sample(range(-30, 30), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7777, 7777),
    ] * 2
    actual = connected_components(
        create_literal_table(session, edges, "a long, b long")
    ).collect()
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_bounded_tiles_cover_each_pair_with_active_member_once(session):
    members = [(1, n, 1, n % 5 == 0) for n in range(120)] + [
        (2, 1, 1, False),
        (2, 2, 1, False),
    ]
    df = create_literal_table(
        session, members, "bucket long, id long, load int, active boolean"
    )
    rows_by_tile_pair = {}
    for row in assign_tile_pairs(df, tile_load=10).collect():
        rows_by_tile_pair.setdefault(
            (row.bucket, row.low_tile, row.high_tile), []
        ).append(row)
    pair_counts = Counter(
        frozenset([a.id, b.id])
        for (_, low, high), rows in rows_by_tile_pair.items()
        for a, b in combinations(rows, 2)
        if (a.active or b.active) and (low == high or a.is_high != b.is_high)
    )
    expected = [
        (a, b) for a, b in combinations(range(120), 2) if a % 5 == 0 or b % 5 == 0
    ]
    assert pair_counts == Counter(map(frozenset, expected))
    assert max(map(len, rows_by_tile_pair.values())) <= 50
    assert {bucket for bucket, _, _ in rows_by_tile_pair} == {1}


def test_salted_join_does_not_drop_or_duplicate_rows(session):
    facts = session.range(90).selectExpr("id", "if(id < 60, 0, id) AS key")
    dimension = session.range(70).selectExpr("id AS key", "-id AS value")
    joined = salted_join(facts, dimension, "key", ["id"], "left").collect()
    expected = [(n, 0 if n < 60 else -n if n < 70 else None) for n in range(90)]
    assert sorted((row.id, row.value) for row in joined) == expected


def test_merges_adjacent_and_overlapping_spans(session):
    spans = [
        (1, 0, 2, "A"),
        (1, 2, 4, "B"),
        (1, 1, 3, "C"),
        (1, 6, 9, "D"),
        (1, 7, 8, "E"),
    ]
    df = create_literal_table(
        session, spans, "key int, start int, end int, name string"
    )
    merged_df = merge_spans(df, ["key"], col("name"))
    (actual,) = merged_df.select(replace_spans(lit("éé45678ü"), col("cuts"))).first()
    assert actual == "A45Dü".encode()

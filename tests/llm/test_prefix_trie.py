"""Tests for the conversation trie against a dict of all prefixes. All chat turns are synthetic."""

from __future__ import annotations

import random

from quotelens.functions.frames import create_literal_table
from quotelens.llm.prefix_trie import build_trie, with_ending_digests
from quotelens.llm.ternary_tree import ROOT, TernaryTree, balanced_insertion_order
from tests.llm.brute_force import ordered_turns, trie_nodes
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_nodes_across_shards(session):
    rng, rows = random.Random(0), []
    for conv_id in rng.sample(range(-50, 1000), 400):
        is_common = rng.random() < 0.4
        for turn in range(2 if is_common else rng.randint(1, 5)):
            text = (
                "hello there"
                if is_common
                else rng.choice(["hello there", "a b c", "so"])
            )
            rows.append((conv_id, 10 * turn, ["user", "assistant"][turn % 2], text))
    empty_convs = [(conv_id,) for conv_id in (*range(2000, 2060), -99)]
    conv_ids = create_literal_table(
        session, [*empty_convs, *empty_convs, rows[0][:1], (None,)], "conv_id long"
    )
    trie = build_trie(
        create_literal_table(session, rows, SCHEMA), conv_ids, turns_per_shard=60
    )

    conversations = ordered_turns(rows) | {conv_id: [] for (conv_id,) in empty_convs}
    assert sorted(with_ending_digests(trie).collect()) == trie_nodes(conversations)
    member_chunks = [row.members for row in trie.endings.collect()]
    assert sorted(member for chunk in member_chunks for member in chunk) == sorted(
        conversations
    )
    assert max(map(len, member_chunks)) < 40


def test_handles_nulls_ties_duplicates_and_long_texts(session):
    rows = [(1, None, None, None), (2, 0, "", ""), (None, 0, "user", "nobody's")]
    rows += [
        (3, 1, "user", "b"),
        (3, 1, "user", "a"),
        (3, 1, "bot", "z"),
        (3, None, "user", "c"),
    ]
    rows += [
        (4, 0, "user", "c"),
        (4, 1, "bot", "z"),
        (4, 2, "user", "a"),
        (4, 2, "user", "a"),
    ]
    rows += [
        (5, 0, "us", "erc"),
        *((n, 0, "user", "very long " * 400_000) for n in (6, 7)),
    ]
    rows += [
        (n, turn, "user", text)
        for n in (8, 9)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    trie = build_trie(
        with_conflicting_columns(create_literal_table(session, rows, SCHEMA))
    )
    assert sorted(with_ending_digests(trie).collect()) == trie_nodes(
        ordered_turns(rows)
    )


def test_empty_input_returns_no_nodes(session):
    assert (
        with_ending_digests(
            build_trie(create_literal_table(session, [], SCHEMA))
        ).collect()
        == []
    )


def test_traversal_is_iterative_and_yields_parents_before_children():
    tree = TernaryTree()
    paths = [
        tree.insert(ids) for ids in (range(50_000), [0, 1, 7], [-1], [0, 1, 7], [])
    ]
    edges = list(tree.walk())
    assert set(edges) == {
        edge for path in paths for edge in zip(path[1:], path, strict=False)
    }
    positions = {ROOT: -1} | {node: i for i, (node, _) in enumerate(edges)}
    assert len(edges) == len(tree) - 1 and all(
        positions[p] < positions[node] for node, p in edges
    )


def test_balanced_insertion_order_yields_medians_first():
    assert list(balanced_insertion_order(7)) == [3, 1, 0, 2, 5, 4, 6]

"""Count tokens under a unigram model, using a trie to share the Viterbi pass between words.

The distinct pre-tokens of the corpus are range-partitioned and sorted, so that those with a common
prefix reach the same task, which inserts them into a trie. Each new node computes the forward
score of its prefix (the log probability of the best segmentation) from its parent's state, and the
terminal node of a pre-token gives its token count. The tokens are never materialised. The trie of
a batch is built one level at a time, so that Python loops once per level instead of once per node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat,
    count,
    explode_outer,
    expr,
    lit,
    regexp_extract_all,
    when,
)
from sentencepiece import SentencePieceProcessor

from quotelens.llm.tables import stage, text
from quotelens.llm.word_table import count_words, split_by_frequency

# A pre-token is a word with its leading spaces, a run of trailing spaces, or a line feed.
PRE_TOKEN_PATTERN = r" *+[^ \n]++| ++|\n"

# Scores are integer millionths of a nat, so that ties are exact and sums do not depend on order.
SCORE_UNIT = 1e-6

_MAX_FREQUENT_WORDS = 1 << 18
_FALLBACK_PENALTY = 10.0
_MAX_SHARED_PREFIX_DEPTH = 64

# Below this many pre-tokens, inserting them one by one is faster than the vectorised path.
_MIN_WORDS_PER_LEVEL = 32

_CODE_POINT_BITS = 21
_UTF8_STARTS = np.array([0, 0x80, 0x800, 0x10000])


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces and their scores. Out-of-vocabulary characters score ``fallback`` per UTF-8 byte."""

    scores: Mapping[str, int]
    fallback: int

    @classmethod
    def from_log_probabilities(
        cls, log_probs: Mapping[str, float]
    ) -> UnigramVocabulary:
        """Build a vocabulary from plain-text pieces, where a leading space marks a word start."""
        scores = {
            piece: round(value / SCORE_UNIT) for piece, value in log_probs.items()
        }
        return cls(scores, min(scores.values()) - round(_FALLBACK_PENALTY / SCORE_UNIT))

    @classmethod
    def load(cls, path: str) -> UnigramVocabulary:
        """Load the vocabulary of a SentencePiece model.

        A unigram model provides log probabilities. A BPE model has only integer ranks, which are
        converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(i).replace("▁", " "): model.get_score(i) for i in ids
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            total = sum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * total) for rank, piece in enumerate(ranked, 1)
            }
        return cls.from_log_probabilities(scores)


class PrefixTrie:
    """A character trie of pre-tokens that caches the best segmentation of every prefix.

    A node is a tuple of its children, its best segmentation and its partial piece matches. A
    segmentation is a ``(score, negated token count)`` pair, so that the greater pair is the more
    probable one, or on a tie the shorter. A partial match is a node of the vocabulary trie paired
    with the segmentation of the text before the match.
    """

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self.fallback = vocabulary.fallback
        self.pieces: dict = {}
        for piece, score in vocabulary.scores.items():
            vocab_node = self.pieces
            for char in piece:
                vocab_node = vocab_node.setdefault(char, {})
            vocab_node[None] = score
        self.clear()

    def clear(self) -> None:
        """Remove all pre-tokens."""
        self.root = ({}, (0, 0), [(self.pieces, (0, 0))])

    def insert(self, pre_token: str) -> tuple[int, int]:
        """Insert a pre-token and return its token count and score. Very long prefixes are not cached."""
        node = self.root
        for char in pre_token[:_MAX_SHARED_PREFIX_DEPTH]:
            children = node[0]
            if char not in children:
                children[char] = self.extend(node, char)
            node = children[char]
        for char in pre_token[_MAX_SHARED_PREFIX_DEPTH:]:
            node = self.extend(node, char)
        return -node[1][1], node[1][0]

    def insert_all(self, pre_tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token counts and scores in bulk. Adjacent pre-tokens share work on common prefixes."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        chars = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        starts = np.cumsum(lengths) - lengths
        results = np.zeros((2, len(lengths)), np.int64)
        pending = np.flatnonzero(lengths)
        root_best = np.zeros((2, 1), np.int64)
        level = [(np.array([0]), root_best)]
        nodes = np.zeros_like(pending)
        depth = 0
        while len(pending) >= _MIN_WORDS_PER_LEVEL:
            level_chars = chars[starts[pending] + depth]
            is_new = np.diff(nodes << _CODE_POINT_BITS | level_chars, prepend=-1) != 0
            level = self.extend_level(level, nodes[is_new], level_chars[is_new])
            nodes, depth = np.cumsum(is_new) - 1, depth + 1
            is_done = lengths[pending] == depth
            results[:, pending[is_done]] = level[-1][1][:, nodes[is_done]]
            pending = pending[~is_done]
            nodes = nodes[~is_done]
        n_tokens, scores = -results[1], results[0]
        for index in pending.tolist():
            n_tokens[index], scores[index] = self.insert(pre_tokens[index])
        return n_tokens, scores

    def extend(self, node: tuple, char: str) -> tuple:
        """Run one step of the forward pass, returning the node for the prefix extended by ``char``."""
        _, (score, negated_count), matches = node
        n_bytes = len(char.encode())
        best = (score + n_bytes * self.fallback, negated_count - n_bytes)
        next_matches = []
        for vocab_node, base in matches:
            if vocab_node := vocab_node.get(char):
                next_matches.append((vocab_node, base))
                if (
                    None in vocab_node
                    and (candidate := (base[0] + vocab_node[None], base[1] - 1)) > best
                ):
                    best = candidate
        next_matches.append((self.pieces, best))
        return {}, best, next_matches

    def extend_level(
        self, level: list[tuple], parents: np.ndarray, chars: np.ndarray
    ) -> list:
        """Vectorised ``extend`` for all nodes at one depth, each given by its parent and code point.

        A level lists its partial matches by start position, with one column per node and vocabulary
        node -1 for no match. The last entry is the empty match, which holds the best segmentations.
        """
        edges, is_piece, scores = self._edges
        n_bytes = _UTF8_STARTS.searchsorted(chars, side="right")
        best = level[-1][1].take(parents, 1) + n_bytes * [[self.fallback], [-1]]
        next_matches = []
        for vocab_nodes, bases in level:
            nodes = np.flatnonzero(vocab_nodes[parents] >= 0)
            edge_keys = vocab_nodes[parents[nodes]] << _CODE_POINT_BITS | chars[nodes]
            targets = edges.searchsorted(edge_keys, side="right") - 1
            if not (has_edge := edges[targets] == edge_keys).any():
                continue
            vocab_nodes = np.full(len(parents), -1)
            bases = bases.take(parents, 1)
            vocab_nodes[nodes[has_edge]] = targets[has_edge]
            next_matches.append((vocab_nodes, bases))
            ends_piece = has_edge & is_piece[targets]
            nodes = nodes[ends_piece]
            targets = targets[ends_piece]
            score = bases[0][nodes] + scores[targets]
            neg_count = bases[1][nodes] - 1
            is_better = np.where(
                score == best[0][nodes],
                neg_count > best[1][nodes],
                score > best[0][nodes],
            )
            best[:, nodes[is_better]] = score[is_better], neg_count[is_better]
        return [*next_matches, (np.zeros_like(parents), best)]

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The incoming edge, end-of-piece flag and score of each node in the vocabulary trie.

        An edge packs the parent's index with a code point. Breadth-first numbering keeps edges sorted.
        """
        vocab_nodes, edges = [self.pieces], [-1]
        for index, vocab_node in enumerate(vocab_nodes):
            for char in sorted(filter(None, vocab_node)):
                vocab_nodes.append(vocab_node[char])
                edges.append(index << _CODE_POINT_BITS | ord(char))
        is_piece = [None in node for node in vocab_nodes]
        scores = [node.get(None, 0) for node in vocab_nodes]
        return np.array(edges), np.array(is_piece), np.array(scores)


def build_pre_token_table(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``(word, n, n_tokens, score)`` per distinct pre-token, where ``n`` is its frequency."""

    def segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(vocabulary)
        for batch in batches:
            trie.clear()
            n_tokens, scores = trie.insert_all(batch["word"].to_pylist())
            with_counts = batch.append_column(
                "n_tokens", pa.array(n_tokens, pa.int64())
            )
            yield with_counts.append_column("score", pa.array(scores, pa.int64()))

    counts = count_words(docs, _pre_tokens())
    by_prefix = counts.repartitionByRange("word").sortWithinPartitions("word")
    return by_prefix.mapInArrow(
        segment, "word string, n long, n_tokens long, score long"
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: UnigramVocabulary,
    by: Sequence[str] = ("doc_id",),
    frequent_words: int = _MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Compute ``n_pre_tokens``, ``n_tokens`` and ``log_probability``, grouped by the ``by`` columns.

    Each text is prefixed with a space and is not normalised. A null or empty text has no tokens.
    All rows of a group are summed, including duplicates, and null is a valid grouping key.
    ``frequent_words`` caps the broadcast size and has no effect on the result. Texts are never
    truncated; a task holds a text's full list of pre-tokens, at about four times the text's size.
    """
    pre_token_table = stage(build_pre_token_table(docs, vocabulary), "pre-tokens")
    frequent, rare = (
        part.drop("n") for part in split_by_frequency(pre_token_table, frequent_words)
    )
    keys = [f"key_{index}" for index in range(len(by))]
    key_columns = (docs[name].alias(key) for name, key in zip(by, keys, strict=True))
    words = docs.select(*key_columns, explode_outer(_pre_tokens()).alias("word"))

    # Pre-aggregate each group's frequent words before the shuffle, into one row with a null word.
    with_frequent = words.join(broadcast(frequent), "word", "left")
    partials = with_frequent.groupBy(
        *keys, expr("if(n_tokens IS NULL, word, NULL) AS word")
    ).agg(
        count("word").alias("n"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("score").alias("score"),
    )
    partials = stage(partials, "word-counts")
    joined = partials.select(*keys, "word", "n").join(rare, "word")
    rare_counts = joined.selectExpr(
        *keys, "n", "n * n_tokens AS n_tokens", "n * score AS score"
    )
    totals = (
        partials.filter("word IS NULL")
        .drop("word")
        .unionByName(rare_counts)
        .groupBy(*keys)
        .agg(
            expr("nvl(sum(n), 0)"),
            expr("nvl(sum(n_tokens), 0)"),
            expr("nvl(sum(cast(score AS decimal(20))), 0)").cast("double") * SCORE_UNIT,
        )
    )
    return totals.toDF(*by, "n_pre_tokens", "n_tokens", "log_probability")


def _pre_tokens() -> Column:
    prefixed = when(text() != "", concat(lit(" "), text()))
    return regexp_extract_all(prefixed, lit(PRE_TOKEN_PATTERN), 0)

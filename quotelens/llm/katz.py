"""Score documents with a Katz backoff n-gram language model.

A word observed after its context gets its Good-Turing discounted relative frequency. Any other
word gets its lower-order probability times a backoff weight that makes the sum exactly 1.
N-grams are never pruned, not even singletons.

Each order is a table range-partitioned on sampled split points, with one row per shard. A frequent
context can span any number of shards, and only the sums of contexts on a shard boundary are
merged. Lookups recurse over these tables: a holder sends its distinct n-grams to their shards, and
each shard queries the next lower order for any it lacks. A holder is a document block or a shard,
stored as a row with an ``address`` and a ``parcel`` payload of ``n_entries`` entries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, posexplode

from quotelens.llm import ngrams
from quotelens.llm.arrays import (
    list_column_to_numpy,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from quotelens.llm.discounts import (
    MAX_DISCOUNTED_COUNT,
    ContextSums,
    Unigrams,
    good_turing_discounts,
)
from quotelens.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    Route,
    map_payloads,
    pack,
    build_message_table,
    merge_messages,
    unpack,
)
from quotelens.llm.tables import stage
from quotelens.llm.word_ids import Block, Corpus, TaskSizes, Vocabulary, encode_corpus
from quotelens.operators.ordering import with_row_number
from quotelens.session import scratch_scope

# Pseudocount that the unigram baseline adds to every word, including the unknown word.
BASELINE_SMOOTHING = 0.1

# Caps each order's broadcast split points and boundary sums at about 50 MB.
_MAX_SHARDS = 1 << 20
_SAMPLES_PER_SHARD = 64

_COUNTS_SCHEMA = "address long, n_entries long, n_with_count array<long>, parcel binary, lower binary"
_LEVEL_SCHEMA = """address long, parcel binary, boundaries array<struct<
    context: array<long>, counts: double, discounted: double, lower_mass: double>>"""
_SCORES_SCHEMA = """doc_id long, is_training boolean, n_tokens long, n_known long,
    base_score double, score double"""


@dataclass(frozen=True)
class KatzSettings:
    """Model and execution settings. Only ``order`` affects the scores.

    Each order has up to a million shards; past that limit, shards exceed ``sizes``. Highest-order
    lookups run in ``waves`` passes, each of which frees its shuffle data before the next starts.
    """

    order: int = 3
    waves: int = 2
    sizes: TaskSizes = TaskSizes()

    def __post_init__(self) -> None:
        if self.order < 2 or self.waves < 1:
            raise ValueError("order must be at least 2, and waves at least 1")


@dataclass(frozen=True)
class NgramLevel:
    """The n-grams of one order. ``boundaries`` holds the split points' contexts and their sums."""

    table: DataFrame
    route: Route
    discounts: np.ndarray
    splitters: Broadcast[np.ndarray]
    boundaries: Broadcast[Columns]


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: the ranked vocabulary, its counts, and the ``levels`` from bigrams up."""

    vocabulary: Vocabulary
    levels: tuple[NgramLevel, ...]
    settings: KatzSettings


def fit_katz(docs: DataFrame, settings: KatzSettings = KatzSettings()) -> KatzModel:
    """Fit a model on all rows, including duplicates. A null text counts as one ``END`` token."""
    with scratch_scope(docs.sparkSession) as scope:
        model = _fit_corpus(encode_corpus(docs, lit(True), settings.sizes), settings)
        for component in (model.vocabulary, *model.levels):
            scope.keep(component.table)
        return model


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return one row per input row, regardless of ``doc_id``, with log10 probability as ``score``.

    ``n_tokens`` includes the end token, so a null or empty text has one token. ``n_known`` counts
    the tokens seen in training, and ``train_tokens`` is the size of the training corpus. All
    out-of-vocabulary words map to one unknown word. ``base_score`` is the log10 probability under
    a unigram model with additive smoothing. A model fitted on an empty corpus contains only the
    unknown word and scores every text 0.

    A text is never split across tasks and needs about 30 times its size in task memory.
    """
    with scratch_scope(docs.sparkSession) as scope:
        corpus = encode_corpus(docs, lit(False), model.settings.sizes, model.vocabulary)
        return scope.keep(_score_corpus(corpus, model)).drop("is_training")


def fit_and_score(
    docs: DataFrame, is_training: Column, settings: KatzSettings = KatzSettings()
) -> DataFrame:
    """Fit on the ``is_training`` rows and return the ``score_documents`` output plus that flag.

    The texts are read and tokenised once, and only the scores remain in scratch storage.
    """
    with scratch_scope(docs.sparkSession) as scope:
        corpus = encode_corpus(docs, is_training, settings.sizes)
        return scope.keep(_score_corpus(corpus, _fit_corpus(corpus, settings)))


def _fit_corpus(corpus: Corpus, settings: KatzSettings) -> KatzModel:
    get_counts = partial(_count_training_ngrams, settings.order)
    unigrams = corpus.vocabulary.unigrams
    levels = _fit_levels(
        corpus.blocks, get_counts, settings.order, unigrams, settings.sizes
    )
    return KatzModel(corpus.vocabulary, levels, settings)


def _fit_levels(
    holders: DataFrame,
    get_counts: Callable[[Columns, int], tuple[np.ndarray, np.ndarray]],
    order: int,
    unigrams: Unigrams,
    sizes: TaskSizes,
) -> tuple[NgramLevel, ...]:
    """Aggregate counts recursively from ``order`` down, then compute backoff weights bottom-up.

    ``get_counts(columns, step)`` returns the sorted n-grams and counts from every ``step``-th
    entry of a holder.
    """
    if order == 1:
        return ()
    sc = holders.sparkSession.sparkContext
    with scratch_scope(holders.sparkSession) as scope:
        splitters = sc.broadcast(
            _choose_split_points(holders, get_counts, order, sizes)
        )
        route = Route(splitters.value.shape[1] + 1, sizes.fan_out)

        def send_counts(holder: int, columns: Columns) -> pa.Table:
            grams, counts = get_counts(columns, 1)
            return route.send(
                holder, ngrams.assign_shards(splitters.value, grams), [*grams, counts]
            )

        messages = route.deliver(map_payloads(holders, send_counts, MESSAGE_SCHEMA))
        counts = stage(
            messages.applyInArrow(_count_shard, _COUNTS_SCHEMA),
            "counts",
            large_rows=True,
        )
        counts_of_counts = (
            counts.select(posexplode("n_with_count")).groupBy("pos").sum("col")
        )
        discounts = good_turing_discounts(dict(counts_of_counts.collect()))

        lower_counts = counts.selectExpr("address", "n_entries", "lower AS parcel")
        lower_levels = _fit_levels(
            lower_counts, _read_ngram_counts, order - 1, unigrams, sizes
        )
        answers = _look_up_probabilities(
            lower_counts,
            lambda columns: np.array(columns[:-1]),
            route,
            lower_levels,
            unigrams,
        )
        shards = counts.select("address", "parcel").groupBy("address").cogroup(answers)
        weighted_shards = shards.applyInArrow(
            partial(_compute_backoff_weights, discounts, splitters), _LEVEL_SCHEMA
        )
        table = scope.keep(stage(weighted_shards, f"order-{order}", large_rows=True))
        for level in lower_levels:
            scope.keep(level.table)
    boundaries = sc.broadcast(_merge_boundaries(table, order))
    return *lower_levels, NgramLevel(
        table.drop("boundaries"), route, discounts, splitters, boundaries
    )


def _choose_split_points(
    holders: DataFrame, get_counts: Callable, order: int, sizes: TaskSizes
) -> np.ndarray:
    n_entries = holders.agg(F.sum("n_entries")).first()[0] or 0
    n_shards = min(math.ceil(n_entries / sizes.shard_entries), _MAX_SHARDS)
    if n_shards <= 1:
        return np.zeros((order, 0), np.int64)
    step = math.ceil(n_entries / (n_shards * _SAMPLES_PER_SHARD))

    def sample_ngrams(holder: int, columns: Columns) -> pa.Table:
        grams = pa.array(get_counts(columns, step)[0].T.tolist(), pa.list_(pa.int64()))
        return pa.table({"gram": grams, "holder": np.full(len(grams), holder)})

    sample = stage(
        map_payloads(holders, sample_ngrams, "gram array<long>, holder long"), "sample"
    )
    ranked = with_row_number(sample, ["gram", "holder"], "rank")
    split_points = ranked.filter(
        f"rank % {math.ceil(n_entries / step / n_shards)} = 0"
    ).toArrow()
    return ngrams.distinct(
        list_column_to_numpy(split_points["gram"])[0].reshape(-1, order).T
    )[0]


def _merge_boundaries(table: DataFrame, order: int) -> Columns:
    merged = table.select(inline("boundaries")).groupBy("context").sum().toArrow()
    contexts, inverse = ngrams.distinct(
        list_column_to_numpy(merged["context"])[0].reshape(-1, order - 1).T
    )
    return contexts, *(np.bincount(inverse, sums) for sums in merged.columns[1:])


def _look_up_probabilities(
    holders: DataFrame,
    get_ngrams: Callable[[Columns], np.ndarray],
    way_back: Route,
    levels: Sequence[NgramLevel],
    unigrams: Unigrams,
    n_waves: int = 1,
) -> GroupedData:
    """Look up the probabilities of each holder's sorted n-grams.

    Returns response messages grouped by holder, to be decoded with ``_probabilities``.
    """
    if not levels:

        def look_up_unigrams(holder: int, columns: Columns) -> pa.Table:
            words = get_ngrams(columns)[0]
            answers = [np.arange(len(words)), unigrams.probability(words)]
            return build_message_table([(holder, holder, answers)])

        return map_payloads(holders, look_up_unigrams, MESSAGE_SCHEMA).groupBy(
            "address"
        )

    *lower_levels, level = levels
    route, splitters = level.route, level.splitters

    def send_requests(wave: int, holder: int, columns: Columns) -> pa.Table:
        grams = get_ngrams(columns)
        shard_ids = ngrams.assign_shards(splitters.value, grams)
        positions = np.flatnonzero(shard_ids % n_waves == wave)
        payload = [
            np.full(len(positions), holder),
            positions,
            *grams.take(positions, axis=1),
        ]
        return route.send(holder, shard_ids[positions], payload)

    def run_lookup_wave(wave: int) -> DataFrame:
        requests = route.deliver(
            map_payloads(holders, partial(send_requests, wave), MESSAGE_SCHEMA)
        )
        shards = level.table.filter(f"address % {n_waves} = {wave}").groupBy("address")
        search_fn = partial(_search_shard, level.discounts, level.boundaries, way_back)
        results = shards.cogroup(requests).applyInArrow(
            search_fn, f"{MESSAGE_SCHEMA}, is_answer boolean"
        )
        return stage(results, "answers", large_rows=True)

    results = reduce(DataFrame.union, map(run_lookup_wave, range(n_waves)))
    unseen = results.filter("NOT is_answer").drop("is_answer")
    lower_answers = _look_up_probabilities(
        unseen,
        lambda columns: _distinct_backoff_ngrams(columns)[0],
        route,
        lower_levels,
        unigrams,
    )
    cogrouped = unseen.groupBy("address").cogroup(lower_answers)
    backoff_answers = cogrouped.applyInArrow(
        partial(_apply_backoff, way_back), MESSAGE_SCHEMA
    )
    return way_back.deliver(
        results.filter("is_answer").drop("is_answer").union(backoff_answers)
    )


def _score_corpus(corpus: Corpus, model: KatzModel) -> DataFrame:
    blocks = corpus.blocks
    order = model.settings.order
    unigrams = model.vocabulary.unigrams

    def get_distinct_ngrams(columns: Columns) -> np.ndarray:
        block = Block(*columns)
        return block.ids.take(
            ngrams.count(ngrams.extract_ngrams(block.codes, block.lengths, order))[0]
        )

    with scratch_scope(blocks.sparkSession) as scope:
        n_waves = model.settings.waves
        answers = _look_up_probabilities(
            blocks, get_distinct_ngrams, corpus.route, model.levels, unigrams, n_waves
        )
        score_fn = partial(_score_block, order, unigrams)
        scores = (
            blocks.groupBy("address")
            .cogroup(answers)
            .applyInArrow(score_fn, _SCORES_SCHEMA)
        )
        train_tokens = lit(unigrams.n_tokens).cast("bigint")
        return scope.keep(
            stage(scores.withColumn("train_tokens", train_tokens), "scores")
        )


def _count_training_ngrams(
    order: int, columns: Columns, step: int
) -> tuple[np.ndarray, np.ndarray]:
    block = Block(*columns)
    positions = np.flatnonzero(np.repeat(block.is_training > 0, block.lengths))[::step]
    all_grams = ngrams.extract_ngrams(block.codes, block.lengths, order)
    grams, counts = ngrams.count(all_grams.take(positions, axis=1))
    return block.ids.take(grams), counts


def _read_ngram_counts(columns: Columns, step: int) -> tuple[np.ndarray, np.ndarray]:
    sample = np.array(columns)[:, step // 2 :: step]
    return sample[:-1], sample[-1]


def _count_shard(parcels: pa.Table) -> pa.Table:
    """Aggregate a shard's n-gram counts, with partial counts for the next order down in ``lower``."""
    *words, counts = merge_messages(parcels)
    grams, counts = ngrams.sum_counts_by_ngram(np.array(words), counts)
    lower_grams, lower_counts = ngrams.sum_counts_by_ngram(
        ngrams.to_backoff_ngrams(grams), counts
    )
    row = {
        "address": parcels["address"][0].as_py(),
        "n_entries": len(lower_counts),
        "n_with_count": np.bincount(
            counts[counts <= MAX_DISCOUNTED_COUNT + 1], minlength=1
        ),
        "parcel": pack([*grams, counts]),
        "lower": pack([*lower_grams, lower_counts]),
    }
    return pa.Table.from_pylist([row])


def _compute_backoff_weights(
    discounts: np.ndarray,
    splitters: Broadcast[np.ndarray],
    shard: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    """Append each context's total and backoff weight; emit partial sums for boundary contexts."""
    *words, counts = unpack(shard["parcel"][0])
    grams = np.array(words)
    starts = run_offsets(*words[:-1])[:-1]
    lower_probs = _probabilities(answers)[
        ngrams.distinct(ngrams.to_backoff_ngrams(grams))[1]
    ]
    terms = (counts.astype(float), discounts.take(counts, mode="clip"), lower_probs)
    sums = ContextSums(*(np.add.reduceat(term, starts) for term in terms))

    address = shard["address"][0].as_py()
    split_contexts = splitters.value[:-1, max(address - 1, 0) : address + 1].T.tolist()
    outer_contexts = {
        index: grams[:-1, starts[index]].tolist() for index in (0, len(starts) - 1)
    }
    boundaries = [
        (context, *(values[index] for values in sums))
        for index, context in outer_contexts.items()
        if context in split_contexts
    ]
    fields = {"context": pa.list_(pa.int64())} | dict.fromkeys(
        sums._fields, pa.float64()
    )
    return pa.table(
        {
            "address": [address],
            "parcel": [pack([*words, counts, sums.totals(), sums.backoff_weights()])],
            "boundaries": pa.array([boundaries], pa.list_(pa.struct(fields))),
        }
    )


def _search_shard(
    discounts: np.ndarray,
    boundaries: Broadcast[Columns],
    way_back: Route,
    shard: pa.Table,
    requests: pa.Table,
) -> pa.Table:
    """Return probabilities for a shard's hits, plus one message of misses and backoff weights."""
    if not requests.num_rows:
        return build_message_table([]).append_column(
            "is_answer", pa.array([], pa.bool_())
        )
    address = requests["address"][0].as_py()
    requesters, positions, *words = merge_messages(requests)
    requested_grams = np.array(words)
    empty_shard = np.zeros((len(requested_grams) + 3, 0), np.int64)
    *words, counts, totals, weights = (
        unpack(shard["parcel"][0]) if shard.num_rows else empty_shard
    )
    grams = np.array(words)
    context_offsets = run_offsets(*words[:-1])
    contexts = grams[:-1].take(context_offsets[:-1], axis=1)
    boundary_contexts = boundaries.value[0]
    boundary_sums = ContextSums(*boundaries.value[1:])
    is_boundary, indices = ngrams.search_sorted_ngrams(boundary_contexts, contexts)
    totals[is_boundary] = boundary_sums.totals()[indices]

    is_seen, indices = ngrams.search_sorted_ngrams(grams, requested_grams)
    probs = (counts - discounts.take(counts, mode="clip")) / totals[
        offsets_to_segment_ids(context_offsets)
    ]
    answers = way_back.send(
        address, requesters[is_seen], [positions[is_seen], probs[indices]]
    )

    unseen = requested_grams[:, ~is_seen]
    backoff_weights = np.ones(unseen.shape[1])
    for known_contexts, known_weights in (
        (contexts, weights),
        (boundary_contexts, boundary_sums.backoff_weights()),
    ):
        is_known, indices = ngrams.search_sorted_ngrams(known_contexts, unseen[:-1])
        backoff_weights[is_known] = known_weights[indices]
    backoff_payload = [
        requesters[~is_seen],
        positions[~is_seen],
        backoff_weights,
        *ngrams.to_backoff_ngrams(unseen),
    ]
    messages = pa.concat_tables(
        [
            answers,
            build_message_table(
                [(address, address, backoff_payload)] * bool(len(backoff_weights))
            ),
        ]
    )
    return messages.append_column(
        "is_answer", pa.array(np.arange(len(messages)) < len(answers))
    )


def _distinct_backoff_ngrams(unseen: Columns) -> tuple[np.ndarray, np.ndarray]:
    return ngrams.distinct(np.array(unseen[3:]))


def _apply_backoff(way_back: Route, unseen: pa.Table, answers: pa.Table) -> pa.Table:
    requesters, positions, backoff_weights, *_ = columns = unpack(unseen["parcel"][0])
    lower_probs = _probabilities(answers)[_distinct_backoff_ngrams(columns)[1]]
    return way_back.send(
        unseen["address"][0].as_py(),
        requesters,
        [positions, backoff_weights * lower_probs],
    )


def _probabilities(answers: pa.Table) -> np.ndarray:
    positions, probs = merge_messages(answers)
    return np.bincount(positions, probs)


def _score_block(
    order: int, words: Unigrams, holder: pa.Table, answers: pa.Table
) -> pa.Table:
    block = Block(*unpack(holder["parcel"][0]))
    _, inverse = ngrams.distinct(
        ngrams.extract_ngrams(block.codes, block.lengths, order)
    )
    counts = words.count(block.ids)
    smoothed_total = words.n_tokens + BASELINE_SMOOTHING * (words.n_words.sum() + 1)
    token_metrics = {
        "n_known": np.sign(counts)[block.codes],
        "base_score": np.log10((counts + BASELINE_SMOOTHING) / smoothed_total)[
            block.codes
        ],
        "score": np.log10(_probabilities(answers))[inverse],
    }
    starts = lengths_to_offsets(block.lengths)[:-1]
    return pa.table(
        {"doc_id": holder["doc_ids"][0].values, "is_training": block.is_training > 0}
        | {"n_tokens": block.lengths}
        | {
            name: np.add.reduceat(values, starts)
            for name, values in token_metrics.items()
        }
    )

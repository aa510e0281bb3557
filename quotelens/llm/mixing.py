"""Mix sources to target weights by capped water-filling, using only built-in functions.

The sampling plan has one row per source: the number of full epochs, and a cutoff on a seeded sample
key below which a document is included one extra time. Applying the plan does not shuffle the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from quotelens.llm.tables import doc_id, packed_row, stage, text, unpack_row
from quotelens.operators.joins import join_dimension, materialize_and_broadcast_if_small
from quotelens.operators.ordering import with_row_number

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The sample key (the "draw" column) has 62 bits. The top 14 select a stratum, which limits each
# window partition to 1/16,384 of a source's documents or to 16,384 partial sums.
_SAMPLE_KEY_BITS = 62
_BITS_WITHIN_STRATUM = 48


@dataclass(frozen=True)
class MixSettings:
    """Settings that control how much of each source is sampled.

    ``weights`` maps sources, including None, to weights; unlisted sources are excluded. If it is a
    sequence, it is cycled over the sources in code-point order, nulls last. The word budget is
    ``share`` times the corpus word count, and each source is capped at ``max_epochs`` times its
    own word count.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        amounts = (*values, self.share, self.max_epochs)
        if not values or not all(0 <= amount < float("inf") for amount in amounts):
            raise ValueError(
                "weights, share and max_epochs must be given, finite and not negative"
            )


def allocate_word_budget(
    docs: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, repeats)`` for each row of ``docs``.

    Sizes are word counts. Each source's sampled word count is within half a document of its
    target. If the caps make the budget unreachable, every weighted source is sampled up to its
    cap. Null is treated as a regular source, and sources with no words are excluded. Duplicate
    rows are each counted and get the same number of repeats. The result is independent of row
    order and partitioning. Texts of any length are counted in full and are never shuffled.
    """
    doc_sizes = stage(
        _with_size_and_sample_key(docs, settings.seed, doc_id(), "source"), "sizes"
    )
    allocated = _with_repeats(
        doc_sizes, _build_sampling_plan(doc_sizes, settings), doc_sizes
    )
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "repeats"
    )


def mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, as often as ``allocate_word_budget`` specifies."""
    doc_sizes = stage(_with_size_and_sample_key(docs, settings.seed, "source"), "sizes")
    packed_docs = _with_size_and_sample_key(docs, settings.seed, packed_row())
    allocated = _with_repeats(
        packed_docs, _build_sampling_plan(doc_sizes, settings), doc_sizes
    )
    return unpack_row(
        allocated.select("row", explode(array_repeat(lit(True), "repeats")))
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column to ``sources``, which must have ``source_size`` and ``weight``.

    The budget is split by weight. Sources that exceed their cap are clamped and the remainder is
    redistributed until none exceeds it. The water level never decreases, so each iteration needs
    only one aggregation over the sources.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_n_clamped = 0.0, -1
    while True:
        is_clamped = level * weight > cap
        n_clamped, clamped_total, unclamped_weight = sources.agg(
            count_if(is_clamped),
            F.sum(when(is_clamped, cap)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if n_clamped == prev_n_clamped or not unclamped_weight:
            return sources.withColumn("target", least(level * weight, cap))
        level = max(level, (budget - (clamped_total or 0.0)) / unclamped_weight)
        prev_n_clamped = n_clamped


def _with_size_and_sample_key(
    docs: DataFrame, seed: int, *passthrough_cols: Column | str
) -> DataFrame:
    doc_key = coalesce(doc_id(), xxhash64(text()))
    return docs.select(
        *passthrough_cols,
        expr("nvl(concat('=', source), '') AS source_key"),
        regexp_count(text(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
        shiftrightunsigned(xxhash64(lit(seed), doc_key), 64 - _SAMPLE_KEY_BITS).alias(
            "draw"
        ),
    )


def _build_sampling_plan(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = stage(_with_weights(sources, settings.weights).drop("source"), "sources")
    budget = settings.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = water_fill(sources, budget, settings.max_epochs)
    full_epochs = targets.withColumn(
        "epochs", expr("nvl(floor(try_divide(target, source_size)), 0)")
    )
    remainders = full_epochs.selectExpr(
        "source_key", "target - epochs * source_size AS wanted"
    )
    cutoffs = _compute_sampling_cutoffs(doc_sizes, remainders.filter("wanted > 0"))
    return stage(full_epochs.join(cutoffs, "source_key", "left"), "mix-plan")


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_array = array(*(lit(float(weight)) for weight in weights))
    numbered = with_row_number(sources, ["source"], "place")
    weight_idx = ((col("place") - 1) % len(weights)).cast("int")
    return numbered.withColumn("weight", get(weight_array, weight_idx)).drop("place")


def _compute_sampling_cutoffs(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the sample key cutoff per source that gives the word count closest to ``wanted``.

    A cumulative sum over the strata finds the boundary stratum where that count is reached. A
    second cumulative sum within that stratum finds the boundary document.
    """
    stratum_keys = ["source_key", "stratum"]
    stratified = doc_sizes.withColumn(
        "stratum", shiftright("draw", _BITS_WITHIN_STRATUM)
    )
    strata = _compute_cumulative_sizes(stratified, ["source_key"], "stratum").join(
        remainders, "source_key"
    )
    boundary = strata.filter("before <= wanted AND wanted < before + size")
    boundary = materialize_and_broadcast_if_small(
        boundary.selectExpr(*stratum_keys, "wanted - before AS wanted")
    )
    boundary_sizes = _compute_cumulative_sizes(
        stratified.join(boundary, stratum_keys), [*stratum_keys, "wanted"], "draw"
    )
    upper_bound = F.max(when(expr("before + size / 2 <= wanted"), col("draw") + 1))
    cutoff = coalesce(upper_bound, shiftleft("stratum", _BITS_WITHIN_STRATUM))
    return (
        boundary_sizes.groupBy(*stratum_keys)
        .agg(cutoff.alias("cutoff"))
        .drop("stratum")
    )


def _compute_cumulative_sizes(
    df: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    totals = df.groupBy(*partition_cols, order_col).agg(F.sum("size").alias("size"))
    running_total = F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    )
    return totals.withColumn("before", running_total - col("size"))


def _with_repeats(df: DataFrame, plan: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    joined = join_dimension(df, plan, "source_key", "inner", ["draw"], origin=doc_sizes)
    return joined.withColumn("repeats", expr("int(epochs + if(draw < cutoff, 1, 0))"))

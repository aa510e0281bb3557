"""Gradient-boosted tree classifier for candidate PII spans, applied as a single SQL expression."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from quotelens.llm.pii_candidates import generate_candidates
from quotelens.llm.tables import row_key, stage, text
from quotelens.session import scratch_scope
from quotelens.sources.filesystem import read_json, write_json

_JOIN_KEYS = ["key_id", "key_hash"]
_CALIBRATION_FRACTION = 0.3


@dataclass(frozen=True)
class SpanModelSettings:
    """Training and calibration settings for the span model.

    Training uses a seeded sample of at most ``max_candidates`` candidates. Each kind's threshold
    is the score at which its held-out candidates are PII with probability ``precision``.
    """

    max_candidates: int = 100_000
    n_trees: int = 16
    depth: int = 5
    learning_rate: float = 0.4
    precision: float = 0.8
    seed: int = 0


@dataclass(frozen=True)
class SpanModel:
    """The tree ensemble as SQL over the ``features`` array, and a score threshold per kind."""

    score_sql: str
    thresholds: Mapping[str, float]

    def accepts(self) -> Column:
        """Return whether a candidate meets its kind's threshold. Kinds without one are rejected."""
        threshold_cases = (
            when(col("kind") == kind, threshold)
            for kind, threshold in self.thresholds.items()
        )
        return expr(self.score_sql) >= coalesce(*threshold_cases, lit(float("inf")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpanModel:
        """Load a model written by ``save``. The file contains SQL, so only load trusted files."""
        return cls(**read_json(spark, path))


def fit_span_model(
    annotated: DataFrame,
    settings: SpanModelSettings = SpanModelSettings(),
    hold_out_by: str = "text",
) -> SpanModel:
    """Train on documents whose ``spans`` list the ``kind``, ``start`` and ``end`` of all their PII.

    A candidate is positive if it exactly matches a span. Other candidates are negative, except
    those that are ``certain`` or contained in a span, which are dropped. Documents for 30% of the
    ``hold_out_by`` values are held out to calibrate the thresholds. If there are no training
    candidates, the model accepts nothing.
    """
    with scratch_scope(annotated.sparkSession):
        examples = stage(
            _sample_labelled_candidates(annotated, settings, hold_out_by),
            "span-examples",
        )
        vectors = examples.withColumn("features", array_to_vector("features"))
        training = vectors.filter("NOT held_out")
        if training.isEmpty():
            return SpanModel("0d", {})
        gbt_model = GBTClassifier(
            maxIter=settings.n_trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            minInstancesPerNode=5,
            seed=settings.seed,
        ).fit(training)
        score_sql = trees_as_sql(gbt_model)
        held_out = examples.filter("held_out").selectExpr(
            "kind", "label", f"{score_sql} AS score"
        )
        return SpanModel(score_sql, calibrate(held_out, settings.precision))


def calibrate(scored: DataFrame, precision: float) -> dict[str, float]:
    """Find the ``score`` per ``kind`` at which an isotonic fit of ``label`` reaches ``precision``.

    This is where the cumulative sum of ``label - precision``, in descending score order, peaks.
    The returned threshold is the midpoint between that score and the next lower one.
    """
    score_gains = scored.groupBy("kind", "score").agg(
        F.sum(col("label") - precision).alias("gain")
    )
    score_window = Window.partitionBy("kind").orderBy(desc("score"))
    next_score = coalesce(lead("score").over(score_window), col("score"))
    thresholds = score_gains.select(
        "kind",
        F.sum("gain").over(score_window).alias("gain"),
        ((col("score") + next_score) / 2).alias("cut"),
    )
    best = (
        thresholds.filter("gain > 0")
        .groupBy("kind")
        .agg(F.max(struct("gain", "cut"))["cut"])
    )
    return dict(best.collect())


def trees_as_sql(model: GBTClassificationModel) -> str:
    """Build SQL for the weighted sum of the trees' predictions by parsing their debug strings."""

    def parse_node(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if line.startswith("Predict: "):
            return f"{line.removeprefix('Predict: ')}d"
        feature, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left = parse_node(lines)
        _ = next(lines)
        right = parse_node(lines)
        return f"if(features[{feature}] <= {threshold}d, {left}, {right})"

    trees = (
        parse_node(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return " + ".join(
        f"{w}d * {tree}" for w, tree in zip(model.treeWeights, trees, strict=True)
    )


def _sample_labelled_candidates(
    annotated: DataFrame, settings: SpanModelSettings, hold_out_by: str
) -> DataFrame:
    seed = lit(settings.seed)
    hash_bucket = pmod(xxhash64(seed, hold_out_by), 100)
    held_out = (hash_bucket < 100 * _CALIBRATION_FRACTION).alias("held_out")
    docs = stage(annotated.select(*row_key(), text(), "spans", held_out), "annotated")
    span_keys = [*_JOIN_KEYS, "kind", "start", "end"]
    ground_truth = docs.select(*_JOIN_KEYS, "spans").dropDuplicates(_JOIN_KEYS)
    candidates = generate_candidates(docs, [*_JOIN_KEYS, "held_out"]).join(
        ground_truth, _JOIN_KEYS
    )
    is_exact_match = expr(
        "exists(spans, s -> (s.kind, s.start, s.end) = (kind, start, end)) IS TRUE"
    )
    is_contained = expr("exists(spans, s -> s.start <= start AND s.end >= end) IS TRUE")
    eligible = candidates.filter(is_exact_match | ~(is_contained | col("certain")))
    labelled = eligible.withColumn("label", is_exact_match.cast("double"))
    sample = labelled.orderBy(xxhash64(seed, *span_keys), "features").limit(
        settings.max_candidates
    )
    return sample.select("kind", "features", "label", "held_out")

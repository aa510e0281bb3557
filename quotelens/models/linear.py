"""Ordinary least squares on the price features, using normal equations aggregated in Spark.

One-hot encoding makes these equations singular, so they are solved directly with a rank-revealing
eigendecomposition. The highest-cardinality feature has a diagonal block and is eliminated first,
which leaves a small dense system regardless of how many levels it has.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, from_json, lit, try_element_at

from quotelens.functions.frames import aggregate
from quotelens.functions.numeric import double
from quotelens.models.encoding import (
    PREDICTION,
    FeatureEncoding,
    level_label,
    level_label_sql,
)

# With all columns scaled to unit norm, eigenvalues up to this threshold indicate collinearity.
_RANK_TOLERANCE = 1e-11

# Maximum allowed correlation between any column and the residuals.
_RESIDUAL_TOLERANCE = 1e-5


class FitError(ArithmeticError):
    """The least-squares problem could not be solved to working precision."""


@dataclass(frozen=True)
class LinearModel:
    """A fitted intercept, an effect per categorical level, and a mean and slope per numeric feature.

    Effects average zero over the training rows, so an unseen level is treated as average.
    A model without an intercept is unfitted and predicts null.
    """

    intercept: float | None = None
    effects: dict[str, dict[str, float]] = field(default_factory=dict)
    slopes: dict[str, tuple[float, float]] = field(default_factory=dict)

    def transform(self, quotes: DataFrame) -> DataFrame:
        """Add the prediction column to cleaned quotes that have all numeric features."""
        prediction = lit(self.intercept).cast("double")
        for name, effects in self.effects.items():
            effect_map = from_json(lit(json.dumps(effects)), "map<string, double>")
            prediction += coalesce(
                try_element_at(effect_map, expr(level_label_sql(name))), lit(0.0)
            )
        for name, (mean, slope) in self.slopes.items():
            prediction += expr(f"({name} - {double(mean)}) * {double(slope)}")
        return quotes.withColumn(PREDICTION, prediction)

    def importances(self) -> dict[str, float]:
        """Return an empty dict, since importance cannot be attributed among collinear features."""
        return {}

    def to_document(self) -> dict:
        """Serialize the model to a plain dict."""
        return asdict(self)


def fit_linear(
    train: DataFrame, encoding: FeatureEncoding, label: str = "unit_price"
) -> LinearModel:
    """Fit the SQL expression ``label`` in one pass. Raise ``FitError`` if the solve is inaccurate."""
    group_feature = max(encoding.levels, key=lambda name: len(encoding.levels[name]))
    other_levels = {
        name: levels
        for name, levels in encoding.levels.items()
        if name != group_feature
    }
    group_sizes, group_sums, gram = _build_normal_equations(
        train, encoding, label, group_feature
    )
    group_effects, coefficients = solve_least_squares(group_sizes, group_sums, gram)

    block_ends = np.cumsum([len(levels) for levels in other_levels.values()])
    *other_effects, slopes = np.split(coefficients, block_ends)
    counts = [group_sizes, *np.split(gram.diagonal(), block_ends)[:-1]]
    intercept, effects = 0.0, {}
    blocks = zip(
        [group_feature, *other_levels],
        [group_effects, *other_effects],
        counts,
        strict=True,
    )
    for name, values, level_counts in blocks:
        mean_effect = float(np.average(values, weights=level_counts))
        labels = map(level_label, encoding.levels[name])
        effects[name] = dict(zip(labels, (values - mean_effect).tolist(), strict=True))
        intercept += mean_effect
    scaled_slopes = zip(encoding.scales.items(), slopes.tolist(), strict=True)
    return LinearModel(
        intercept,
        effects,
        {name: (mean, slope / sd) for (name, (mean, sd)), slope in scaled_slopes},
    )


def solve_least_squares(
    group_sizes: np.ndarray, group_sums: np.ndarray, gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for the fixed effects of disjoint row groups and the coefficients of the other columns.

    ``group_sums`` holds the per-group sums of those columns, followed by the label. ``gram`` is
    their Gram matrix. The solution is validated against the normal equations before it is returned.
    """
    if not np.isfinite(gram).all():
        raise FitError(
            "The sums of squares overflow; the training rows hold absurd values"
        )
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    group_means = group_sums / group_sizes[:, None]
    within_gram = (gram - group_sums.T @ group_means) / norms / norms[:, None]
    eigvals, eigvecs = np.linalg.eigh(within_gram[:-1, :-1])
    basis = eigvecs[:, eigvals > _RANK_TOLERANCE]
    eigvals = eigvals[eigvals > _RANK_TOLERANCE]
    coefficients = (
        basis @ (within_gram[-1, :-1] @ basis / eigvals) * norms[-1] / norms[:-1]
    )

    residual_weights = np.append(-coefficients, 1)
    effects = group_means @ residual_weights
    errors = (
        (gram[:-1] @ residual_weights - effects @ group_sums[:, :-1])
        / norms[:-1]
        / norms[-1]
    )
    if not (np.abs(errors) <= _RESIDUAL_TOLERANCE).all():
        raise FitError(f"The normal equations are missed by {np.abs(errors).max():.1e}")
    return effects, coefficients


def _build_normal_equations(
    train: DataFrame, encoding: FeatureEncoding, label: str, group_feature: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the arguments of ``solve_least_squares``, grouping by the levels of ``group_feature``.

    The columns are the other features' levels, the standard scores and the label. The driver
    collects one row per pair of co-occurring levels.
    """
    terms = [*encoding.standard_scores().values(), f"({label})"]
    term_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = {"n": "count(*)"} | {
        f"sum_{i}": f"sum({term})" for i, term in enumerate(terms)
    }
    sums |= {f"sum_{i}_{j}": f"sum({terms[i]} * {terms[j]})" for i, j in term_pairs}
    features = sorted(encoding.levels, key=lambda name: name != group_feature)
    grouped = aggregate(train, features, **sums)
    grouped = grouped.selectExpr(
        *(f"{level_label_sql(name)} AS {name}" for name in features), *sums
    )
    feature_pairs = [list(pair) for pair in combinations(features, 2)]
    table = (
        grouped.groupingSets(feature_pairs, *features)
        .agg(*(F.sum(s).alias(s) for s in sums))
        .toArrow()
    )
    totals = np.column_stack([table[name].to_numpy() for name in sums])

    def encode_levels(name: str) -> np.ndarray:
        labels = pa.array(map(level_label, encoding.levels[name]), pa.string())
        return pc.index_in(table[name], labels).fill_null(-1).to_numpy()

    block_starts = np.cumsum(
        [0, *(len(encoding.levels[name]) for name in features[1:])]
    )
    offsets = dict(zip(features[1:], block_starts, strict=False))
    n_one_hot = block_starts[-1]
    group_sums = np.zeros((len(encoding.levels[group_feature]), n_one_hot + len(terms)))
    gram_upper = np.zeros((n_one_hot + len(terms),) * 2)
    for left, right in feature_pairs:
        mask = (encode_levels(left) >= 0) & (encode_levels(right) >= 0)
        left_idx = encode_levels(left)[mask]
        right_idx = offsets[right] + encode_levels(right)[mask]
        counts = totals[mask, 0]
        term_sums = totals[mask, 1 : 1 + len(terms)]
        if left != group_feature:
            gram_upper[offsets[left] + left_idx, right_idx] = counts
            continue
        group_sums[left_idx, right_idx] = counts
        np.add.at(gram_upper, (right_idx, right_idx), counts)
        np.add.at(gram_upper[:, n_one_hot:], right_idx, term_sums)
        if right == features[1]:
            np.add.at(group_sums[:, n_one_hot:], left_idx, term_sums)
            gram_upper[*(n_one_hot + np.array(term_pairs).T)] = totals[
                mask, 1 + len(terms) :
            ].sum(axis=0)
    return (
        group_sums[:, : block_starts[1]].sum(axis=1),
        group_sums,
        gram_upper + np.triu(gram_upper, 1).T,
    )

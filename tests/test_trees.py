"""Test random forests and boosted trees against a reference tree and across cluster layouts."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from quotelens.config import ModelSettings
from quotelens.models.encoding import CATEGORICAL_FEATURES, model_rows
from quotelens.queries import models
from quotelens.sources.outputs import OutputFolder
from tests.builders import column, quotes

SETTINGS = ModelSettings(max_bins=12, forest_trees=3, forest_depth=4, boosting_trees=5)


@pytest.fixture(scope="module")
def rows(spark):
    """Return model rows for synthetic quotes, a third of which have identical features."""
    rng, overrides = random.Random(0), []
    for i in range(600):
        country = rng.choice(["Germany", "India", "", None])
        volume = rng.randint(1, 900)
        price = 50 * len(country or "") + 2000 / math.sqrt(volume) + rng.uniform(0, 30)
        features = {"country": country, "order_volume": volume, "lead_time_days": i % 7}
        overrides.append({"unit_price": price} | (features if i % 3 else {}))
    return model_rows(quotes(spark, overrides))


def fit_reference_tree(bins, weights, labels, max_depth, min_leaf_rows):
    """Fit a tree by exhaustive split search and return per-row predictions and the tree depth."""
    in_bag = weights > 0
    best_split = None
    best_gain = 0
    for feature_idx, feature_bins in enumerate(bins) if max_depth else ():
        for value in np.unique(feature_bins[in_bag]):
            left = (
                feature_bins == value
                if feature_idx < len(CATEGORICAL_FEATURES)
                else feature_bins <= value
            )
            if min((left & in_bag).sum(), (~left & in_bag).sum()) >= min_leaf_rows:
                w_left, w_right = (float(weights[mask].sum()) for mask in (left, ~left))
                mean_diff = (weights * labels)[left].sum() / w_left - (
                    weights * labels
                )[~left].sum() / w_right
                if (
                    gain := w_left * w_right / (w_left + w_right) * mean_diff**2
                ) > best_gain:
                    best_split, best_gain = left, gain
    predictions = np.full(len(labels), np.average(labels, weights=weights))
    depth = 0
    for mask in () if best_split is None else (best_split, ~best_split):
        subtree = fit_reference_tree(
            bins[:, mask], weights[mask], labels[mask], max_depth - 1, min_leaf_rows
        )
        predictions[mask], depth = subtree[0], max(depth, subtree[1] + 1)
    return predictions, depth


def test_depth_limit_reduces_accuracy_at_full_scale(spark, medium_data, tmp_path):
    result_pdf = (
        models.deep_forest_comparison(spark, medium_data, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert list(result_pdf) == [
        "row_no",
        "split",
        "unit_price",
        "deep_price",
        "limited_price",
    ]
    predictions = result_pdf.iloc[:, 3:]
    train_labels = result_pdf.unit_price[result_pdf.split == "train"]
    assert (
        result_pdf.row_no.is_unique
        and predictions.stack().between(train_labels.min(), train_labels.max()).all()
    )
    mae_by_split = (
        predictions.sub(result_pdf.unit_price, axis=0)
        .abs()
        .groupby(result_pdf.split)
        .mean()
    )
    mae_ratios = mae_by_split.deep_price / mae_by_split.limited_price
    assert mae_ratios["test"] <= 0.9 and mae_ratios["train"] <= 0.6

    deep, limited = (
        OutputFolder(spark, str(tmp_path)).read("forest_depth_comparison").collect()
    )
    assert [deep.mae, limited.mae] == pytest.approx(
        mae_by_split.loc["test"].tolist(), abs=1e-4
    )
    assert (
        deep.n_rows == len(result_pdf)
        and deep.greatest_depth > 20
        and limited.greatest_depth == 8
    )

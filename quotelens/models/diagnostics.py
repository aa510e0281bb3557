"""Diagnostic tables and overpriced-quote detection for a fitted price model."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from quotelens.config import OVERPRICE_THRESHOLD
from quotelens.functions.frames import (
    aggregate,
    with_derived_columns,
    create_literal_table,
)
from quotelens.functions.numeric import double
from quotelens.models.encoding import PREDICTION
from quotelens.models.regressors import PriceModel
from quotelens.session import materialize

_BIN_SCHEMA = "bin_no bigint, bin_low double, bin_high double"


def bin_residuals(predictions: DataFrame, n_bins: int = 50) -> DataFrame:
    """Return an equal-width histogram of the residuals (predicted minus actual price).

    The last bin includes its upper edge. If all residuals are equal, bins span one euro around them.
    """
    residuals = materialize(
        predictions.selectExpr(f"{PREDICTION} - unit_price AS residual"), "errors"
    )
    low, high = (
        residuals.selectExpr("min(residual)", "max(residual)").fillna(0.0).first()
    )
    edges = np.linspace(low, high, n_bins + 1).tolist()
    if len(set(edges)) < len(edges):
        edges = np.linspace(low - 0.5, high + 0.5, n_bins + 1).tolist()
    binned = Bucketizer(splits=edges, inputCol="residual", outputCol="bin").transform(
        residuals
    )
    counts = aggregate(
        with_derived_columns(binned, bin_no="bigint(bin) + 1"),
        ["bin_no"],
        n_quotes="count(*)",
    )
    records = [
        (bin_no, edges[bin_no - 1], edges[bin_no]) for bin_no in range(1, n_bins + 1)
    ]
    bins = create_literal_table(predictions.sparkSession, records, _BIN_SCHEMA)
    return bins.join(counts, "bin_no", "left").fillna({"n_quotes": 0})


def summarize_fit(comparison: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the best model's metrics and the range of its test prices."""
    price_range = predictions.selectExpr(
        f"""struct(min(least(actual_unit_price, {PREDICTION})) AS price_min,
            max(greatest(actual_unit_price, {PREDICTION})) AS price_max)"""
    )
    best = comparison.filter("is_best").withColumn("prices", price_range.scalar())
    return best.select(
        "model", "n_rows", "n_test", "mae", "rmse", "r2", "mape_pct", "prices.*"
    )


def leading_features(importances: DataFrame, count: int = 12) -> DataFrame:
    """Return the top ``count`` features by importance, with display labels for charts."""
    return importances.filter(f"importance_rank <= {count}").selectExpr(
        "importance_rank",
        "feature",
        "replace(replace(replace(feature, 'cat__'), 'num__'), '_', ' ') AS label",
        "importance",
        "source_model",
    )


def flag_overpriced(
    quotes: DataFrame, model: PriceModel, threshold: float = OVERPRICE_THRESHOLD
) -> DataFrame:
    """Add a model's ``expected_price``, the ``excess`` over it, and ``is_overpriced``."""
    return with_derived_columns(
        model.transform(quotes).withColumnRenamed(PREDICTION, "expected_price"),
        excess="unit_price - expected_price",
        is_overpriced=f"unit_price > expected_price * {double(1 + threshold)}",
    )

"""K-means supplier segmentation on the five scores, to cross-check the manually set categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from quotelens.functions.frames import with_derived_columns
from quotelens.operators.joins import with_group_aggregates
from quotelens.operators.scorecard import SCORE_COLUMNS, SUPPLIER_KEY

_MAX_STARTS = 10


def segment_suppliers(
    scores: DataFrame, n_segments: int = 6, seed: int = 42
) -> DataFrame:
    """Assign each fully scored supplier a ``segment`` and its ``distance`` to the centroid.

    Segments are numbered from 1 and none is empty, so fewer distinct profiles give fewer segments.
    """
    complete_scores = scores.select(*SUPPLIER_KEY, *SCORE_COLUMNS).dropna(
        subset=SCORE_COLUMNS
    )
    n_segments = (
        complete_scores.select(*SCORE_COLUMNS).distinct().limit(n_segments).count()
    )
    if n_segments > 1:
        features = VectorAssembler(
            inputCols=SCORE_COLUMNS, outputCol="features"
        ).transform(complete_scores)
        predictions = _fit_kmeans(features, n_segments, seed).transform(features)
        segmented = with_derived_columns(predictions, segment="bigint(prediction) + 1")
    else:
        segmented = with_derived_columns(complete_scores, segment="1L")
    centroid_exprs = {f"_centre_{name}": f"avg({name})" for name in SCORE_COLUMNS}
    squared_distance = " + ".join(
        f"pow({name} - _centre_{name}, 2)" for name in SCORE_COLUMNS
    )
    return with_group_aggregates(segmented, ["segment"], **centroid_exprs).selectExpr(
        *SUPPLIER_KEY,
        *SCORE_COLUMNS,
        "segment",
        f"sqrt({squared_distance}) AS distance",
    )


def _fit_kmeans(features: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more initialization steps if a cluster is empty."""
    for attempt in range(_MAX_STARTS):
        model = KMeans(
            k=k, seed=seed + attempt, initSteps=2 + 2 * attempt, maxIter=300
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"k-means found no {k} non-empty segments in {_MAX_STARTS} starts"
    )

"""Stage 5: publish the supplier scorecard."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from quotelens.config import ScoreWeights
from quotelens.operators.scorecard import build_scorecard, format_for_display
from quotelens.sources.outputs import OutputFolder

SCORECARD_TABLES = ("supplier_scorecard", "supplier_scorecard_exact")

logger = logging.getLogger(__name__)


def publish_scorecard(
    quotes: DataFrame, output: OutputFolder, weights: ScoreWeights = ScoreWeights()
) -> dict[str, int]:
    """Write the scorecard tables from processed quotes and return supplier counts per category.

    ``supplier_scorecard`` is sorted and rounded for display. ``supplier_scorecard_exact`` keeps
    the metrics at full precision for downstream reports.
    """
    output.write("supplier_scorecard_exact", build_scorecard(quotes, weights))
    scorecard = output.read("supplier_scorecard_exact")
    output.write("supplier_scorecard", format_for_display(scorecard))
    category_counts = dict(scorecard.groupBy("supplier_category").count().collect())
    logger.info("Suppliers per category: %s", category_counts)
    return category_counts

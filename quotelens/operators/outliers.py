"""Price outliers by Tukey's rule: more than 1.5 interquartile ranges outside the quartiles."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame

from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.numeric import double
from quotelens.operators.joins import (
    broadcast_if_small,
    materialize_and_broadcast_if_small,
)
from quotelens.operators.quantiles import (
    exact_quantiles,
    quantiles_from_counts,
    value_counts,
)
from quotelens.session import materialize

IQR_MULTIPLIER = 1.5

# Prices this close to a fence count as inliers, so floating-point error cannot create outliers.
FENCE_TOLERANCE = 1e-6

_FENCE_MARGIN = f"({double(IQR_MULTIPLIER)} * (q3 - q1) + {double(FENCE_TOLERANCE)})"
FENCES = {"low_fence": f"q1 - {_FENCE_MARGIN}", "high_fence": f"q3 + {_FENCE_MARGIN}"}

_GROUP_KEY = ["component_type", "quarter"]


def find_outlier_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes outside their component's fences, with the ``side`` and ``fence`` crossed."""
    quartiles = exact_quantiles(
        quotes, ["component_type"], "unit_price", q1=0.25, q3=0.75
    )
    joined = quotes.join(
        materialize_and_broadcast_if_small(with_derived_columns(quartiles, **FENCES)),
        "component_type",
    )
    return with_derived_columns(
        joined.filter("unit_price NOT BETWEEN low_fence AND high_fence"),
        side="IF(unit_price < low_fence, 'low', 'high')",
        fence="IF(unit_price < low_fence, low_fence, high_fence)",
    )


def compute_trimmed_benchmarks(quotes: DataFrame) -> DataFrame:
    """Compute the mean price per component and quarter after iteratively removing all outliers.

    Trimming uses the counts of distinct prices, so the quotes are read only once. Each iteration
    is a distributed job over the counts of the groups that still have outliers.
    """
    dated_quotes = quotes.filter("quarter IS NOT NULL")
    counts = materialize(
        value_counts(dated_quotes, _GROUP_KEY, "unit_price"), "value-counts"
    )
    fences = _compute_final_fences(counts)
    joined = with_derived_columns(
        counts.join(materialize_and_broadcast_if_small(fences), _GROUP_KEY),
        kept="IF(value BETWEEN low_fence AND high_fence, value, NULL)",
    )
    inlier_count_expr = "sum(IF(kept IS NULL, 0, n))"
    return aggregate(
        joined,
        _GROUP_KEY,
        n_quotes="sum(n)",
        n_rounds="max(n_rounds)",
        n_kept=inlier_count_expr,
        benchmark_price=f"sum(kept * n) / {inlier_count_expr}",
        price_low="min(kept)",
        price_high="max(kept)",
    )


def _compute_final_fences(counts: DataFrame) -> DataFrame:
    """Return each group's final inlier range and the number of iterations that removed outliers."""
    converged_dfs = []
    for n_rounds in itertools.count():
        fences = with_derived_columns(
            quantiles_from_counts(counts, _GROUP_KEY, q1=0.25, q3=0.75), **FENCES
        )
        joined = counts.join(
            broadcast_if_small(materialize(fences, "fences")), _GROUP_KEY
        )
        joined = with_derived_columns(
            joined, inside="value BETWEEN low_fence AND high_fence"
        )
        group_status = aggregate(
            joined,
            _GROUP_KEY,
            n_rounds=f"bigint({n_rounds})",
            low_fence="min(value)",
            high_fence="max(value)",
            spared="bool_and(inside)",
        )
        group_status = materialize(group_status, "verdicts")
        converged_dfs.append(group_status.filter("spared").drop("spared"))
        pending_groups = group_status.filter("NOT spared").select(*_GROUP_KEY)
        if pending_groups.isEmpty():
            break
        inliers = joined.filter("inside").join(
            broadcast_if_small(pending_groups), _GROUP_KEY, "left_semi"
        )
        counts = materialize(inliers.select(*counts.columns), "value-counts")
    return reduce(DataFrame.unionByName, converged_dfs)

"""Aggregate expressions for regression and error metrics. All support map-side aggregation."""

from quotelens.functions.numeric import clip


def has_multiple_values(value: str) -> str:
    """Check whether a group has at least two distinct values.

    A variance check is unreliable: floating-point error from merging partial aggregates can give
    a constant column a small nonzero variance.
    """
    return f"(min({value}) < max({value}))"


def stable_mean(value: str) -> str:
    """Compute the mean, returning the exact value when the group is constant."""
    return f"IF({has_multiple_values(value)}, avg({value}), min({value}))"


def pearson(x: str, y: str) -> str:
    """Compute the Pearson correlation over non-null pairs; null if either input is constant."""
    x, y = _mask_incomplete_pairs(x, y)
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({has_multiple_values(x)} AND {has_multiple_values(y)}, {clip(r, -1, 1)}, NULL)"


def linear_fit_metrics(x: str, y: str) -> dict[str, str]:
    """Compute the count, correlation and least-squares fit of ``y`` on ``x``.

    The slope and intercept are null if ``x`` is constant.
    """
    x_varies = has_multiple_values(_mask_incomplete_pairs(x, y)[0])
    return {
        "n_quotes": f"regr_count({y}, {x})",
        "pearson_r": pearson(x, y),
        "slope": f"IF({x_varies}, regr_slope({y}, {x}), NULL)",
        "intercept": f"IF({x_varies}, regr_intercept({y}, {x}), NULL)",
    }


def error_metrics(actual: str, predicted: str) -> dict[str, str]:
    """Compute MAE, RMSE, R-squared and MAPE (in percent), ignoring rows with a null ``actual``."""
    error = f"({predicted} - {actual})"
    mse = f"avg({error} * {error})"
    return {
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt({mse})",
        "r2": f"IF({has_multiple_values(actual)}, 1 - try_divide({mse}, var_pop({actual})), NULL)",
        "mape_pct": f"100 * avg(try_divide(abs({error}), abs({actual})))",
    }


def _mask_incomplete_pairs(x: str, y: str) -> tuple[str, str]:
    return f"IF({y} IS NULL, NULL, {x})", f"IF({x} IS NULL, NULL, {y})"

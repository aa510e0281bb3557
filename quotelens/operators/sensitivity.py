"""Price sensitivity to market indices and order volume, fitted per group from aggregated moments."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.numeric import clip, double
from quotelens.functions.statistics import linear_fit_metrics, has_multiple_values
from quotelens.operators.cleaning import PRICE_FLOOR
from quotelens.operators.joins import with_group_aggregates
from quotelens.session import materialize

# Maps each elasticity to its regressor column in the quotes.
ELASTICITIES = {
    "material_elasticity": "raw_material_index",
    "energy_elasticity": "energy_cost_index",
    "fx_elasticity": "exchange_rate_index",
    "volume_elasticity": "order_volume",
}

# A regressor is collinear if the others leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11

_Z_SCORE_95 = 1.96


def material_lines(quotes: DataFrame) -> DataFrame:
    """Compute the correlation and linear fit of price on the raw-material index per component."""
    return aggregate(
        quotes,
        ["component_type"],
        **linear_fit_metrics("raw_material_index", "unit_price"),
    )


def volume_line(quotes: DataFrame) -> DataFrame:
    """Return one row with the correlation and linear fit of relative price on log volume."""
    points = with_derived_columns(quotes, log_volume="ln(order_volume)")
    return aggregate(
        points, [], **linear_fit_metrics("log_volume", "price_ratio_vs_median")
    )


def compute_material_confidence_bands(
    quotes: DataFrame, n_points: int = 100
) -> DataFrame:
    """Evaluate each ``material_lines`` fit at evenly spaced points, with its 95% confidence band.

    The band uses the heteroscedasticity-consistent variance (White, 1980), to which bootstrapping
    the quotes converges. That takes two passes, where bootstrapping would take a thousand.
    """
    points = quotes.selectExpr(
        "component_type", "raw_material_index AS x", "unit_price AS y"
    )
    fit_metrics = linear_fit_metrics("x", "y")
    fitted = with_group_aggregates(
        materialize(points.dropna(), "points"),
        ["component_type"],
        slope=fit_metrics["slope"],
        intercept=fit_metrics["intercept"],
        centre="avg(x)",
    ).filter("slope IS NOT NULL")
    moments = aggregate(
        with_derived_columns(
            fitted, lever="x - centre", miss="pow(y - intercept - slope * x, 2)"
        ),
        ["component_type"],
        **{name: f"max({name})" for name in ("slope", "intercept", "centre")},
        low="min(x)",
        high="max(x)",
        level_variance="avg(miss) / count(*)",
        covariance="try_divide(avg(miss * lever), sum(lever * lever))",
        slope_variance="try_divide(sum(miss * lever * lever), pow(sum(lever * lever), 2))",
    )
    grid = with_derived_columns(moments, point_no=f"explode(sequence(1L, {n_points}L))")
    grid = with_derived_columns(
        grid, x=f"low + (high - low) * ((point_no - 1) / {n_points - 1})"
    )
    variance = """level_variance + 2 * (x - centre) * covariance
        + pow(x - centre, 2) * slope_variance"""
    grid = with_derived_columns(
        grid,
        fitted_price="intercept + slope * x",
        margin=f"{double(_Z_SCORE_95)} * sqrt(greatest({variance}, 0))",
    )
    return grid.selectExpr(
        "component_type",
        "point_no",
        "x AS raw_material_index",
        "fitted_price",
        "fitted_price - margin AS band_low",
        "fitted_price + margin AS band_high",
    )


def estimate_elasticities(quotes: DataFrame) -> DataFrame:
    """Fit a log-log regression of price on the three indices and order volume per component.

    One aggregation computes each component's covariance matrix, whose normal equations are solved
    in place. If there is no unique solution, the coefficients and ``r2`` are null.
    """
    variables = [*ELASTICITIES.values(), "unit_price"]
    target_index = len(ELASTICITIES)
    valid_quotes = quotes.filter(f"unit_price > {double(PRICE_FLOOR)}").dropna(
        subset=variables
    )
    log_values = with_derived_columns(
        valid_quotes, **{f"v{i}": f"ln({name})" for i, name in enumerate(variables)}
    )
    pairs = combinations_with_replacement(range(len(variables)), 2)
    matrix = aggregate(
        log_values,
        ["component_type"],
        n_quotes="count(*)",
        **{f"m{i}_{j}": f"covar_pop(v{i}, v{j})" for i, j in pairs},
        **{
            f"var{i}": f"IF({has_multiple_values(f'v{i}')}, var_pop(v{i}), NULL)"
            for i in range(target_index + 1)
        },
    )
    solved = _solve_normal_equations(matrix, target_index)
    is_full_rank = " AND ".join(
        f"m{i}_{i} > {double(_COLLINEARITY_TOLERANCE)} * var{i}"
        for i in range(target_index)
    )
    r2 = clip(
        f"1 - try_divide(m{target_index}_{target_index}, var{target_index})", 0, 1
    )
    return solved.selectExpr(
        "component_type",
        "n_quotes",
        *(
            f"IF({is_full_rank}, b{i}, NULL) AS {name}"
            for i, name in enumerate(ELASTICITIES)
        ),
        f"IF({is_full_rank}, {r2}, NULL) AS r2",
    )


def _solve_normal_equations(matrix: DataFrame, target_index: int) -> DataFrame:
    """Run Gaussian elimination on the upper triangle ``m{i}_{j}``, whose last index is the target.

    Adds the coefficients ``b{i}``. Afterwards ``m{i}_{i}`` is the residual variance of variable i
    after regressing it on the preceding variables.
    """
    for pivot in range(target_index):
        remaining_pairs = combinations_with_replacement(
            range(pivot + 1, target_index + 1), 2
        )
        reduced = {
            f"m{i}_{j}": f"m{i}_{j} - try_divide(m{pivot}_{i} * m{pivot}_{j}, m{pivot}_{pivot})"
            for i, j in remaining_pairs
        }
        matrix = with_derived_columns(matrix, **reduced)
    for row in reversed(range(target_index)):
        solved_terms = "".join(
            f" - m{row}_{j} * b{j}" for j in range(row + 1, target_index)
        )
        coefficient = f"try_divide(m{row}_{target_index}{solved_terms}, m{row}_{row})"
        matrix = with_derived_columns(matrix, **{f"b{row}": coefficient})
    return matrix

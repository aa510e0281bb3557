"""Tests for price statistics that SQL cannot express, checked against brute-force NumPy."""

import numpy as np
import pytest

from quotelens.functions.frames import create_literal_table
from quotelens.operators.outliers import compute_trimmed_benchmarks
from quotelens.operators.sensitivity import (
    ELASTICITIES,
    estimate_elasticities,
    compute_material_confidence_bands,
)
from quotelens.queries import prices
from quotelens.queries.quotes_sql import PROCESSED_QUOTES
from tests.builders import quotes
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def exact(medium_data):
    """Return the processed quotes computed by the reference SQL."""
    return run_sql(PROCESSED_QUOTES, medium_data).to_pandas()


def fit_log_log(inputs, price):
    design = np.column_stack([np.log(inputs), np.ones(len(price))])
    coefficients, (ss_residual,), *_ = np.linalg.lstsq(design, np.log(price))
    return (
        len(price),
        *coefficients[:4],
        1 - ss_residual / len(price) / np.var(np.log(price)),
    )


def trim_outliers(values):
    sample, n_iterations = np.array(values), 0
    while True:
        q1, q3 = np.quantile(sample, [0.25, 0.75])
        margin = 1.5 * (q3 - q1) + 1e-6
        inliers = sample[(sample >= q1 - margin) & (sample <= q3 + margin)]
        if len(inliers) == len(sample):
            return (
                len(values),
                n_iterations,
                len(sample),
                sample.mean(),
                sample.min(),
                sample.max(),
            )
        sample, n_iterations = inliers, n_iterations + 1


def test_trimming_iterates_until_no_outliers_remain(spark):
    groups = {
        "heavy tail": np.random.default_rng(5).lognormal(3, 0.6, 400).round(0).tolist(),
        "both tails": [0.01, 40.0, *np.linspace(95, 105, 30), 116.0, 900.0],
        "on the fence": [1.0, 2.0, 3.0, 4.0, 7.0],
        "mostly tied": [5.0] * 9 + [5.01],
        "single": [3.0],
    }
    rows = [
        ("Axle", name, price) for name, values in groups.items() for price in values
    ]
    schema = "component_type string, quarter string, unit_price double"
    df = create_literal_table(spark, [*rows, ("Axle", None, 1.0)], schema)
    actual = {row[1]: row[2:] for row in compute_trimmed_benchmarks(df).collect()}
    assert actual == {
        name: pytest.approx(trim_outliers(values)) for name, values in groups.items()
    }
    assert actual["heavy tail"][1] > 1


def test_trimmed_benchmarks_match_numpy_on_full_log(spark, medium_data, exact):
    actual = prices.trimmed_price_benchmark(spark, medium_data).collect()
    groups = exact.groupby(["component_type", "quarter"]).unit_price
    assert {row[:2]: row[2:] for row in actual} == {
        key: pytest.approx(trim_outliers(values)) for key, values in groups
    }


def test_elasticities_match_least_squares_or_are_null_when_rank_deficient(spark):
    rng = np.random.default_rng(6)
    inputs = np.column_stack(
        [rng.uniform(70, 130, (200, 3)), rng.integers(1, 5000, 200)]
    )
    price = np.exp(np.log(inputs) @ [0.5, 0.2, -0.1, -0.06] + rng.normal(2, 0.05, 200))
    valid = [
        dict(
            zip(ELASTICITIES.values(), [*row[:3], int(row[3])], strict=True),
            unit_price=value,
        )
        for row, value in zip(inputs, price, strict=True)
    ]
    groups = {
        "sound": [*valid, {"unit_price": 0.01}, {"order_volume": None}],
        "constant price": [row | {"unit_price": 7.7} for row in valid],
        "constant index": [row | {"energy_cost_index": 91.3} for row in valid],
        "collinear": [
            row | {"energy_cost_index": 2 * row["raw_material_index"]} for row in valid
        ],
        "four quotes": valid[:4],
        "five quotes": valid[:5],
    }
    overrides = [
        row | {"component_type": name} for name, rows in groups.items() for row in rows
    ]
    fits = {
        row[0]: row[1:]
        for row in estimate_elasticities(quotes(spark, overrides)).collect()
    }

    assert fits["sound"] == pytest.approx(fit_log_log(inputs, price))
    assert fits["constant price"] == pytest.approx((200, 0, 0, 0, 0, None))
    assert fits["five quotes"][-1] == pytest.approx(1)
    for name in ("constant index", "collinear", "four quotes"):
        assert fits[name][1:] == (None,) * 5, name


def test_elasticities_match_numpy_on_full_log(spark, medium_data, exact):
    actual = prices.price_elasticities(spark, medium_data).collect()
    input_columns = list(ELASTICITIES.values())
    valid_quotes = exact[exact.unit_price > 0.01].dropna(subset=input_columns)
    assert {row[0]: row[1:] for row in actual} == {
        component: pytest.approx(fit_log_log(rows[input_columns], rows.unit_price))
        for component, rows in valid_quotes.groupby("component_type")
    }


def test_confidence_bands_match_bootstrap(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(70, 110, 1500)
    y = 3 * x + rng.normal(0, 1, 1500) * (x - 65)
    rows = [("Axle", *point) for point in zip(x, y, strict=True)]
    rows += [("Axle", None, 9e9), ("Mirror", 100.0, 1.0), ("Mirror", 100.0, 2.0)]
    schema = "component_type string, raw_material_index double, unit_price double"
    bands = (
        compute_material_confidence_bands(create_literal_table(spark, rows, schema))
        .orderBy("point_no")
        .toPandas()
    )

    grid = np.linspace(x.min(), x.max(), 100)
    resamples = rng.integers(0, 1500, (2000, 1500))
    fits = np.array(
        [np.polyval(np.polyfit(x[idx], y[idx], 1), grid) for idx in resamples]
    )
    low, high = np.percentile(fits, [2.5, 97.5], axis=0)
    assert bands.point_no.tolist() == list(range(1, 101))
    np.testing.assert_allclose(bands.raw_material_index, grid)
    np.testing.assert_allclose(
        bands.fitted_price, np.polyval(np.polyfit(x, y, 1), grid)
    )
    assert (abs(bands.band_low - low) < 0.25 * fits.std(axis=0)).all()
    assert (abs(bands.band_high - high) < 0.25 * fits.std(axis=0)).all()


def test_confidence_bands_match_robust_standard_errors_on_full_log(
    spark, medium_data, exact
):
    bands = prices.material_sensitivity_bands(spark, medium_data).toPandas()
    assert len(bands) == 100 * exact.component_type.nunique()
    for component, band in bands.groupby("component_type"):
        rows = exact[exact.component_type == component]
        x = rows.raw_material_index.to_numpy()
        y = rows.unit_price.to_numpy()
        influence = np.vander(band.raw_material_index, 2) @ np.linalg.pinv(
            np.vander(x, 2)
        )
        residuals = y - np.polyval(np.polyfit(x, y, 1), x)
        margin = 1.96 * np.linalg.norm(influence * residuals, axis=1)
        np.testing.assert_allclose(band.band_low, influence @ y - margin)
        np.testing.assert_allclose(band.band_high, influence @ y + margin)


def assert_near_quantile(values, estimate, probability, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - probability + rank_error) * len(values) + 1


def test_approx_median_is_within_tolerance_and_constant_per_component(
    spark, medium_data, exact
):
    ratios = prices.approx_price_ratio(spark, medium_data).toArrow().to_pandas()
    assert len(ratios) == len(exact)
    assert ratios.price_ratio.equals(
        (ratios.unit_price / ratios.approx_median).round(4)
    )
    for _, group in ratios.groupby("component_type"):
        (median,) = group.approx_median.unique()
        assert_near_quantile(group.unit_price, median, 0.5, rank_error=0.001)


def test_approx_market_profile_is_within_tolerance(spark, medium_data, exact):
    groups = dict(list(exact.groupby(["component_type", "quarter"])))
    groups |= {
        (component, "all"): rows for component, rows in exact.groupby("component_type")
    }
    profile = prices.approx_market_profile(spark, medium_data).collect()
    assert sorted(row[:2] for row in profile) == sorted(groups)
    for row in profile:
        group = groups[row[:2]]
        assert row.n_quotes == len(group)
        assert row.n_suppliers == pytest.approx(
            group.supplier_id.nunique(), rel=0.05, abs=2
        )
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median_price, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(
                group.unit_price, estimate, probability, rank_error=0.01
            )

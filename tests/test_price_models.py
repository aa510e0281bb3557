"""Brute-force and holdout tests for the train/test split, encoding and three price models."""

import math
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from quotelens.config import ModelSettings
from quotelens.functions.frames import with_derived_columns, create_literal_table
from quotelens.models.backtest import backtest_year
from quotelens.models.diagnostics import bin_residuals
from quotelens.models.encoding import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    PREDICTION,
    NoTrainingRowsError,
    fit_encoding,
    model_rows,
    encoded_feature_names,
    with_train_test_split,
)
from quotelens.models.linear import FitError, fit_linear, solve_least_squares
from quotelens.queries import models
from quotelens.queries.quotes_sql import PROCESSED_QUOTES
from tests.builders import FAST_MODEL_SETTINGS, column, quotes
from tests.comparing import run_sql


def to_pandas_by_row_no(df):
    return df.toArrow().to_pandas().set_index("row_no").sort_index()


def rmse(errors):
    return math.sqrt((errors**2).mean())


@pytest.fixture(scope="module")
def clean(spark, medium_data):
    """Return cleaned quotes from the reference SQL, joined with the library's train/test split."""
    reference = (
        run_sql(PROCESSED_QUOTES, medium_data)
        .to_pandas()
        .set_index("row_no")
        .sort_index()
    )
    return reference.join(
        to_pandas_by_row_no(models.holdout_split(spark, medium_data))[
            ["is_modelled", "split"]
        ]
    )


@pytest.fixture(scope="module")
def features(clean):
    """Build the reference feature matrix for the modelled quotes in pandas."""
    modelled = clean[clean.is_modelled]
    train = clean[clean.split == "train"]
    columns = []
    for name in CATEGORICAL_FEATURES:
        columns += [
            modelled[name] == level for level in sorted(train[name].dropna().unique())
        ]
        columns += [modelled[name].isna()] if train[name].isna().any() else []
    columns += [
        (modelled[n] - train[n].mean()) / train[n].std(ddof=0) for n in NUMERIC_FEATURES
    ]
    return pd.concat(columns, axis=1).astype(float)


class TestSplitAndEncoding:
    def test_holds_out_20_percent_of_complete_quotes(self, clean):
        assert clean.is_modelled.equals(clean[NUMERIC_FEATURES].notna().all(axis=1))
        assert clean.is_modelled.equals(clean.split != "excluded")
        n = clean.is_modelled.sum()
        assert abs((clean.split == "test").sum() - 0.2 * n) <= 1 + 2 * math.sqrt(n)

    def test_split_depends_on_seed_but_not_partitioning(self, spark):
        df = quotes(spark, [{}] * 300)
        split = column(with_train_test_split(df), "split")
        assert column(with_train_test_split(df.repartition(5)), "split") == split
        assert (
            column(with_train_test_split(df, ModelSettings(seed=1)), "split") != split
        )

    def test_features_match_pandas_encoding(self, spark, medium_data, features):
        encoded = to_pandas_by_row_no(models.price_features(spark, medium_data))
        np.testing.assert_allclose(np.stack(encoded.features), features, atol=1e-9)

    def test_one_hot_encodes_edge_case_levels_and_ignores_unseen_levels(self, spark):
        regions = ["", "null", "Ａ", "\U0001f697", None]
        encoding = fit_encoding(
            quotes(spark, [{"region": region} for region in regions[::-1]])
        )
        new_rows = [
            {"region": name, "order_volume": 1003} for name in [*regions, "new"]
        ]
        encoded_df = encoding.transform(quotes(spark, new_rows)).select(
            "row_no", "features"
        )
        vectors = np.array(
            [vector.toArray() for vector in column(encoded_df, "features")]
        )
        expected_names = [f"cat__region_{name}" for name in [*regions[:4], "nan"]]
        assert encoded_feature_names(encoding.levels)[3:8] == expected_names
        np.testing.assert_array_equal(vectors[:, 3:8], np.eye(6, 5))
        np.testing.assert_array_equal(vectors[0, 9:], [3, 0, 0, 0, 0, 0, 0, 0])

    def test_excluded_quotes_are_logged_and_not_used_for_training(self, spark, caplog):
        with caplog.at_level("INFO", "quotelens"), pytest.raises(NoTrainingRowsError):
            fit_encoding(model_rows(quotes(spark, [{"logistics_cost": None}] * 2)))
        assert "2 quotes are excluded" in caplog.text


def test_linear_model_matches_exact_least_squares_fit(
    spark, medium_data, clean, features
):
    design = features.assign(intercept=1.0)
    train = clean[clean.split == "train"]
    coefficients = np.linalg.lstsq(design.loc[train.index], train.unit_price)[0]
    predicted = to_pandas_by_row_no(models.linear_price_model(spark, medium_data))[
        PREDICTION
    ]
    assert np.isfinite(predicted).all()
    has_only_seen_levels = features.iloc[:, : -len(NUMERIC_FEATURES)].sum(axis=1) == 5
    errors = (predicted - design @ coefficients)[has_only_seen_levels]
    assert errors.abs().max() < 1e-8 * train.unit_price.std()


def test_collinear_and_constant_features_are_fitted_exactly(spark):
    overrides = [
        {
            "country": f"Land {n % 4}",
            "region": ["Near", None][n % 2],
            "order_volume": n * n,
        }
        | {
            "lead_time_days": n,
            "logistics_cost": 1e9 + 3 * n,
            "unit_price": 5.0 * n + 7 * (n % 4),
        }
        for n in range(40)
    ]
    train_df = quotes(spark, overrides)
    model = fit_linear(train_df, fit_encoding(train_df))
    prices = column(train_df, "unit_price")
    assert column(model.transform(train_df), PREDICTION) == pytest.approx(
        prices, abs=1e-6
    )
    unseen_df = model.transform(
        quotes(spark, [overrides[0] | {"country": "New", "region": "New"}])
    )
    assert column(unseen_df, PREDICTION) == [pytest.approx(7 * 1.5)]


def test_unsolvable_normal_equations_raise_fit_error():
    group_sizes = np.ones(1)
    cross_products = np.zeros((1, 3))
    inconsistent_gram = np.array([[1.0, 1, 1], [1, 1, 0], [1, 0, 1]])
    with pytest.raises(FitError, match="missed by"):
        solve_least_squares(group_sizes, cross_products, inconsistent_gram)
    with pytest.raises(FitError, match="overflow"):
        solve_least_squares(group_sizes, cross_products, inconsistent_gram + np.inf)


@pytest.fixture(scope="module")
def linear_rows(spark):
    """Return two years of quotes whose price is exactly linear in the raw-material index."""
    overrides = [
        {
            "raw_material_index": 50.0 + n,
            "unit_price": 100.0 + 2 * n,
            "month": n % 12 + 1,
        }
        | {"year": 2023 + n % 5 // 3}
        for n in range(240)
    ]
    return model_rows(quotes(spark, overrides))


@pytest.mark.parametrize(
    "query", [models.forest_price_model, models.boosted_price_model]
)
def test_tree_model_scores_every_modelled_quote(spark, small_data, query):
    reference = (
        run_sql(PROCESSED_QUOTES, small_data)
        .to_pandas()
        .dropna(subset=NUMERIC_FEATURES)
    )
    scored = to_pandas_by_row_no(query(spark, small_data, FAST_MODEL_SETTINGS))
    assert scored.index.tolist() == sorted(reference.row_no)
    assert rmse(scored[PREDICTION] - scored.unit_price) < 0.5 * scored.unit_price.std()


def test_identical_residuals_are_binned_over_centered_unit_range(spark):
    scored_df = create_literal_table(
        spark, [(10.0, 12.0)] * 3, f"unit_price double, {PREDICTION} double"
    )
    assert sorted(bin_residuals(scored_df, n_bins=2).collect()) == [
        (1, 1.5, 2, 0),
        (2, 2, 2.5, 3),
    ]


class TestBacktest:
    def test_forecast_outperforms_baseline(self, spark, medium_data, clean):
        dated = clean[clean.is_modelled & clean.quarter.notna()]
        forecasts = to_pandas_by_row_no(
            models.price_forecast_backtest(spark, medium_data)
        )
        assert forecasts.index.equals(dated.index[dated.year == 2024])
        for quarter, rows in forecasts.groupby("quarter"):
            history = dated[dated.quarter < quarter]
            means = history.groupby("component_type").unit_price.mean()
            assert set(rows.n_train) == {len(history)}
            baseline = dated.component_type[rows.index].map(means)
            np.testing.assert_allclose(rows.baseline_price, baseline)
        baseline_rmse = rmse(forecasts.baseline_price - forecasts.unit_price)
        assert (
            rmse(forecasts[PREDICTION] - forecasts.unit_price) <= 0.85 * baseline_rmse
        )

    def test_future_prices_do_not_leak_into_forecast(self, linear_rows):
        original_df = linear_rows.where("year = 2024")
        inflated_df = with_derived_columns(
            original_df, unit_price="unit_price * IF(month >= 7, 10, 1)"
        )
        before, after = (
            to_pandas_by_row_no(backtest_year(df, 2024))
            for df in (original_df, inflated_df)
        )
        assert before[PREDICTION].isna().equals(before.quarter == "2024Q1")
        has_changed = (after[PREDICTION] - before[PREDICTION]).abs() > 1e-6
        assert set(before.quarter[has_changed]) == {"2024Q4"}


def test_encoding_keeps_levels_up_to_limit_and_raises_above_it(spark, monkeypatch):
    monkeypatch.setattr("quotelens.models.encoding.MAX_LEVELS", 7)
    countries = [{"country": f"Land {number}"} for number in range(4)]
    assert len(fit_encoding(quotes(spark, countries[:3])).levels["country"]) == 3
    with pytest.raises(ValueError, match="at most 7 values"):
        fit_encoding(quotes(spark, countries))

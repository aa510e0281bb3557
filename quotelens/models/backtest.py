"""Expanding-window price backtest: each quarter is predicted using only earlier quotes."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.numeric import clip
from quotelens.models.encoding import PREDICTION, NoTrainingRowsError, fit_encoding
from quotelens.models.linear import fit_linear
from quotelens.operators.features import with_calendar
from quotelens.operators.joins import materialize_and_broadcast_if_small
from quotelens.session import run_concurrently

_OUTPUT_COLUMNS = [
    "row_no",
    "quarter",
    "n_train",
    "unit_price",
    "baseline_price",
    PREDICTION,
]


def backtest_year(rows: DataFrame, year: int) -> DataFrame:
    """Return a forecast and a naive baseline for each of the year's ``encoding.model_rows``.

    The forecast is a least-squares fit of the log price, clipped to the historical price range.
    Cost factors are multiplicative, so this fits well and, unlike trees, extrapolates sensibly when
    an index leaves its historical range. The baseline is the component's mean price to date.
    """
    dated_df = with_calendar(rows)
    jobs = [
        partial(_backtest_quarter, dated_df, year, quarter) for quarter in (1, 2, 3, 4)
    ]
    return reduce(DataFrame.unionByName, run_concurrently(rows.sparkSession, jobs))


def _backtest_quarter(rows: DataFrame, year: int, quarter: int) -> DataFrame:
    train_df = rows.filter(f"date < DATE '{date(year, 3 * quarter - 2, 1)}'")
    test_df = rows.filter(f"year = {year} AND quarter(date) = {quarter}")
    try:
        encoding = fit_encoding(train_df)
    except NoTrainingRowsError:
        null_columns = dict.fromkeys(["baseline_price", PREDICTION], "double(NULL)")
        return with_derived_columns(test_df, n_train="0L", **null_columns).select(
            *_OUTPUT_COLUMNS
        )

    labelled_df = with_derived_columns(train_df, label="log1p(unit_price)")
    model = fit_linear(labelled_df, encoding, "label")
    min_label, max_label = labelled_df.selectExpr("min(label)", "max(label)").first()
    baselines = aggregate(
        train_df, ["component_type"], baseline_price="avg(unit_price)"
    )
    forecast = with_derived_columns(
        model.transform(test_df),
        n_train=f"{encoding.n_train}L",
        **{PREDICTION: f"expm1({clip(PREDICTION, min_label, max_label)})"},
    )
    return forecast.join(
        materialize_and_broadcast_if_small(baselines), "component_type", "left"
    ).select(*_OUTPUT_COLUMNS)

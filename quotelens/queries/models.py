"""Queries that fit the price and award models, and report on them.

Single-model queries always retrain. Reports on the best price model reuse the training run stored
in ``output_dir`` if its settings match and the input files are unchanged. Otherwise they train and
store a new run.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotelens.config import OVERPRICE_THRESHOLD, AnalysisWindow, ModelSettings
from quotelens.functions.frames import create_literal_table
from quotelens.models import diagnostics
from quotelens.models.awards import (
    AWARD_FEATURES,
    fit_award_model,
    with_predicted_award_probability,
)
from quotelens.models.backtest import backtest_year
from quotelens.models.comparison import TrainingRun
from quotelens.models.encoding import (
    PREDICTION,
    NoTrainingRowsError,
    model_rows,
    with_train_test_split,
)
from quotelens.models.regressors import BOOSTED, FOREST, LINEAR, TrainingSet
from quotelens.plans import pricing
from quotelens.plans.preparation import LOG_TABLES, QuoteLog
from quotelens.queries.quotes import quote_files_preprocess
from quotelens.schemas import AWARD_COEFFICIENTS
from quotelens.session import materialize
from quotelens.sources.fingerprints import fingerprint_sources
from quotelens.sources.outputs import OutputFolder


def holdout_split(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return each clean quote's train/test split and whether it has all price model features."""
    quotes = with_train_test_split(QuoteLog.read(spark, data_dir).clean, settings)
    return quotes.select("row_no", "quote_id", "is_modelled", "split")


def price_features(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return each modelled quote's feature vector, fitting the encoder on training rows only."""
    dataset = _load_model_rows(spark, data_dir, settings)
    try:
        dataset = TrainingSet(dataset).encoding().transform(dataset)
        features = vector_to_array("features")
    except NoTrainingRowsError:
        features = lit(None).cast("array<double>")
    return dataset.select("row_no", "split", "unit_price", features.alias("features"))


def linear_price_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Predict each modelled quote's price with least-squares linear regression."""
    return _fit_and_predict(spark, data_dir, LINEAR, settings)


def forest_price_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Predict each modelled quote's price with a random forest."""
    return _fit_and_predict(spark, data_dir, FOREST, settings)


def boosted_price_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Predict each modelled quote's price with gradient-boosted trees."""
    return _fit_and_predict(spark, data_dir, BOOSTED, settings)


def price_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train three price models; publish metrics, predictions, importances and the best model."""
    return _train_and_publish(
        data_dir, OutputFolder.at(spark, output_dir), settings
    ).comparison()


def deep_forest_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Predict each modelled quote's price using random forests with and without a depth limit.

    Both forests' metrics and depths are published. The limit is ``settings.forest_depth``.
    """
    quotes = QuoteLog.read(spark, data_dir).clean
    output = OutputFolder.at(spark, output_dir)
    return pricing.publish_forest_depths(quotes, output, settings)


def price_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return each held-out quote's actual price and the best model's prediction."""
    return _ensure_training_run(spark, data_dir, output_dir, settings).read(
        "price_predictions"
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return all features ranked by their importance in the best tree model."""
    return _ensure_training_run(spark, data_dir, output_dir, settings).read(
        "feature_importance"
    )


def top_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
    count: int = 12,
) -> DataFrame:
    """Return the ``count`` most important price features, with readable labels."""
    importances = feature_importance(spark, data_dir, output_dir, settings)
    return diagnostics.leading_features(importances, count)


def residual_histogram(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return a histogram of the best model's residuals on held-out quotes."""
    run_output = _ensure_training_run(spark, data_dir, output_dir, settings)
    bins = diagnostics.bin_residuals(
        run_output.read(pricing.HELD_OUT_TABLE).dropna(subset=[PREDICTION])
    )
    return bins.withColumn(
        "model", lit(pricing.run_record(run_output)["model"]).cast("string")
    )


def fit_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return the best model's metrics and the range of actual and predicted test prices."""
    run_output = _ensure_training_run(spark, data_dir, output_dir, settings)
    comparison = run_output.read("price_model_comparison")
    predictions = run_output.read("price_predictions")
    return diagnostics.summarize_fit(comparison, predictions)


def model_overpriced_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
    threshold: float = OVERPRICE_THRESHOLD,
) -> DataFrame:
    """Flag quotes priced more than ``threshold`` above the best model's prediction.

    The model is always loaded from storage, after being trained and saved if necessary.
    """
    output = OutputFolder.at(spark, output_dir)
    if pricing.has_run(output, settings, data_dir):
        dataset = _load_model_rows(spark, data_dir, settings)
    else:
        dataset = _train_and_publish(data_dir, output, settings).rows
    model = pricing.load_best_model(output)
    return diagnostics.flag_overpriced(dataset, model.predictor, threshold).select(
        "row_no",
        "quote_id",
        "supplier_id",
        "unit_price",
        "expected_price",
        "excess",
        "is_overpriced",
        lit(model.name).cast("string").alias("model"),
    )


def new_quote_pricing(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    files_dir: str | None = None,
    threshold: float = OVERPRICE_THRESHOLD,
) -> DataFrame:
    """Predict prices for uploaded quotes with a saved model and flag the overpriced ones.

    If ``model_dir`` points to a completed training run, training is skipped and the quote log is
    not read. If it is unset, a run is first created or reused in ``output_dir``. If ``files_dir``
    is set, the uploads are read from the CSV files in that directory.
    """
    output = OutputFolder.at(spark, output_dir)
    model_dir = (
        model_dir
        or _ensure_training_run(spark, data_dir, output.root, ModelSettings()).root
    )
    model = pricing.load_best_model(OutputFolder(spark, model_dir))
    uploaded_quotes = quote_files_preprocess(spark, data_dir, output.root, files_dir)
    return pricing.publish_priced_quotes(uploaded_quotes, model, output, threshold)


def price_forecast_backtest(
    spark: SparkSession, data_dir: str, year: int = AnalysisWindow().end.year
) -> DataFrame:
    """Backtest each quarter of ``year`` against a naive baseline, training only on prior quotes."""
    return backtest_year(_load_model_rows(spark, data_dir, ModelSettings()), year)


def award_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the award model, publish its coefficients and predict award probabilities.

    Every quote with complete features is scored, including those with no award decision yet.
    """
    priced_quotes = QuoteLog.read(spark, data_dir).priced
    quotes = priced_quotes.select("row_no", "final_awarded", *AWARD_FEATURES).dropna(
        subset=AWARD_FEATURES
    )
    quotes = materialize(quotes, "award-rows")
    coefficients = fit_award_model(quotes)
    coefficients_df = create_literal_table(
        spark, coefficients.items(), AWARD_COEFFICIENTS
    )
    OutputFolder.at(spark, output_dir).write(
        "award_coefficients", coefficients_df.coalesce(1)
    )
    scored = with_predicted_award_probability(quotes, coefficients)
    return scored.select("row_no", "final_awarded", "award_probability")


def _load_model_rows(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> DataFrame:
    return model_rows(QuoteLog.read(spark, data_dir).clean, settings)


def _train_and_publish(
    data_dir: str, output: OutputFolder, settings: ModelSettings
) -> TrainingRun:
    source_fingerprint = fingerprint_sources(output.spark, data_dir, LOG_TABLES)
    quotes = QuoteLog.read(output.spark, data_dir).clean
    return pricing.publish_price_models(quotes, output, settings, source_fingerprint)


def _ensure_training_run(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: ModelSettings
) -> OutputFolder:
    output = OutputFolder.at(spark, output_dir)
    if not pricing.has_run(output, settings, data_dir):
        price_model_comparison(spark, data_dir, output.root, settings)
    return output


def _fit_and_predict(
    spark: SparkSession, data_dir: str, name: str, settings: ModelSettings
) -> DataFrame:
    dataset = _load_model_rows(spark, data_dir, settings)
    model = TrainingSet(dataset, settings).fit(name)
    return model.transform(dataset).select("row_no", "split", "unit_price", PREDICTION)

"""Logistic regression on past award decisions to estimate a quote's probability of winning."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from quotelens.functions.frames import with_derived_columns
from quotelens.functions.numeric import double, logistic

AWARD_FEATURES = ["price_ratio_vs_median", "on_time_delivery_rate", "defect_rate"]
TERMS = ["intercept", *AWARD_FEATURES]


def fit_award_model(quotes: DataFrame) -> dict[str, float]:
    """Return each term's maximum-likelihood coefficient, or all zeros without training rows."""
    train_df = quotes.dropna(subset=AWARD_FEATURES).filter("final_awarded IN (0, 1)")
    if train_df.isEmpty():
        return dict.fromkeys(TERMS, 0.0)
    features = VectorAssembler(
        inputCols=AWARD_FEATURES, outputCol="features"
    ).transform(train_df)
    logit = LogisticRegression(
        labelCol="final_awarded", family="binomial", maxIter=500, tol=1e-10
    )
    model = logit.fit(features)
    return dict(
        zip(
            TERMS,
            [model.intercept, *model.coefficients.toArray().tolist()],
            strict=True,
        )
    )


def with_predicted_award_probability(
    quotes: DataFrame, coefficients: dict[str, float]
) -> DataFrame:
    """Add ``award_probability`` to decided and undecided quotes using the fitted coefficients."""
    feature_terms = [
        f"{double(coefficients[name])} * {name}" for name in AWARD_FEATURES
    ]
    log_odds = " + ".join([double(coefficients["intercept"]), *feature_terms])
    return with_derived_columns(quotes, award_probability=logistic(log_odds))

"""Train/test splitting and feature encoding for the price models."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame

from quotelens.config import ModelSettings
from quotelens.functions.frames import aggregate, collect_at_most, with_derived_columns
from quotelens.functions.numeric import double
from quotelens.functions.statistics import stable_mean, has_multiple_values
from quotelens.session import materialize, run_concurrently
from quotelens.sizing import ensure_min_parallelism

CATEGORICAL_FEATURES = [
    "component_type",
    "component_category",
    "country",
    "region",
    "contract_type",
]
NUMERIC_FEATURES = [
    "order_volume",
    "raw_material_index",
    "energy_cost_index",
    "exchange_rate_index",
    "lead_time_days",
    "supplier_capacity_utilization",
    "logistics_cost",
    "sustainability_score",
]
HAS_ALL_NUMERIC_FEATURES = " AND ".join(
    f"{name} IS NOT NULL" for name in NUMERIC_FEATURES
)

PREDICTION = "predicted_unit_price"

# Every task holds all levels, and a histogram has one cell per level. A higher cardinality than
# this indicates that a column contains free text or ids.
MAX_LEVELS = 1 << 16

logger = logging.getLogger(__name__)


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""


def with_train_test_split(
    quotes: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Add ``is_modelled`` and ``split``: ``train``, ``test`` or ``excluded`` (null numeric feature).

    The split uses a seeded hash of ``row_no``. Unlike ``randomSplit``, it is deterministic across
    jobs, regardless of partitioning and task retries.
    """
    uniform_expr = (
        f"shiftrightunsigned(xxhash64({settings.seed}, row_no), 11) / {double(2**53)}"
    )
    train_test_expr = (
        f"IF({uniform_expr} < {double(settings.test_share)}, 'test', 'train')"
    )
    split_expr = f"IF({HAS_ALL_NUMERIC_FEATURES}, {train_test_expr}, 'excluded')"
    return with_derived_columns(
        quotes, is_modelled=HAS_ALL_NUMERIC_FEATURES, split=split_expr
    )


def model_rows(
    quotes: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return the training and test rows of clean quotes, materialized for multi-pass fitting.

    Logs how many quotes are excluded because of a missing numeric feature.
    """
    metadata_columns = ["row_no", "quote_id", "supplier_id", "year", "month", "split"]
    columns = [
        *metadata_columns,
        "unit_price",
        *CATEGORICAL_FEATURES,
        *NUMERIC_FEATURES,
    ]
    split_df = with_train_test_split(quotes, settings).selectExpr(*columns)
    materialized_df = ensure_min_parallelism(materialize(split_df, "model-rows"))
    n_excluded = materialized_df.filter("split = 'excluded'").count()
    logger.info(
        "%d quotes are excluded from the models for missing features", n_excluded
    )
    return materialized_df.filter("split != 'excluded'")


@dataclass(frozen=True)
class FeatureEncoding:
    """Categorical feature ``levels``, and each numeric feature's mean and standard deviation."""

    levels: dict[str, list[str | None]]
    scales: dict[str, tuple[float, float]]
    n_train: int

    def standard_scores(self) -> dict[str, str]:
        """Return a z-score SQL expression for each numeric feature."""
        return {
            name: f"(({name} - {double(mean)}) / {double(stddev)})"
            for name, (mean, stddev) in self.scales.items()
        }

    def transform(self, quotes: DataFrame) -> DataFrame:
        """Add the ``features`` vector, with entries in the order of ``encoded_feature_names``."""
        label_exprs = {f"_label_{name}": level_label_sql(name) for name in self.levels}
        scaled_exprs = {
            f"_scaled_{name}": score for name, score in self.standard_scores().items()
        }
        index_columns = [f"_code_{name}" for name in self.levels]
        one_hot_columns = [f"_slots_{name}" for name in self.levels]
        stages = [
            *(
                _build_string_indexer(name, values)
                for name, values in self.levels.items()
            ),
            # The indexer maps unseen values to the last index, so dropLast encodes them as zeros.
            OneHotEncoder(
                inputCols=index_columns, outputCols=one_hot_columns, dropLast=True
            ),
            VectorAssembler(
                inputCols=[*one_hot_columns, *scaled_exprs], outputCol="features"
            ),
        ]
        quotes = with_derived_columns(quotes, **label_exprs, **scaled_exprs)
        return Pipeline(stages=stages).fit(quotes).transform(quotes)


def encoded_feature_names(levels: dict[str, list[str | None]]) -> list[str]:
    """Return the one-hot feature names, followed by the numeric feature names."""
    feature_levels = [
        (name, "nan" if level is None else level)
        for name in levels
        for level in levels[name]
    ]
    numeric_names = [f"num__{name}" for name in NUMERIC_FEATURES]
    return [f"cat__{name}_{level}" for name, level in feature_levels] + numeric_names


def level_label(level: str | None) -> str:
    """Return a non-null, non-empty key for a level, as required by maps and indexers."""
    return "null" if level is None else f"={level}"


def level_label_sql(column: str) -> str:
    """Return the SQL equivalent of ``level_label`` for a column."""
    return f"coalesce('=' || {column}, 'null')"


def fit_encoding(train: DataFrame) -> FeatureEncoding:
    """Fit one-hot encoding and standardization on the training rows.

    Each categorical value gets an index, in code point order with null last; values unseen in
    training get none. Numeric features are scaled by their population standard deviation. Raises if
    the categorical features have more than ``MAX_LEVELS`` distinct values in total.
    """
    scale_exprs = {
        name: f"struct({stable_mean(name)}, IF({has_multiple_values(name)}, stddev_pop({name}), 1))"
        for name in NUMERIC_FEATURES
    }
    jobs = [
        aggregate(train, [], n_train="count(*)", **scale_exprs).first,
        partial(_collect_levels, train),
    ]
    stats, levels = run_concurrently(train.sparkSession, jobs)
    if not stats.n_train:
        raise NoTrainingRowsError("No training quote has all numeric features")
    return FeatureEncoding(
        levels, {name: tuple(stats[name]) for name in scale_exprs}, stats.n_train
    )


def _build_string_indexer(name: str, levels: list[str | None]) -> StringIndexerModel:
    labels = list(map(level_label, levels))
    return StringIndexerModel.from_labels(
        labels, f"_label_{name}", f"_code_{name}", "keep"
    )


def _collect_levels(train: DataFrame) -> dict[str, list[str | None]]:
    """Collect each feature's distinct values. Like the coefficients, they are part of the model."""
    levels_df = train.unpivot([], CATEGORICAL_FEATURES, "feature", "level").distinct()
    rows = collect_at_most(
        levels_df, MAX_LEVELS, f"values of {', '.join(CATEGORICAL_FEATURES)}"
    )
    rows.sort(key=lambda row: (row.level is None, row.level or ""))
    return {
        name: [row.level for row in rows if row.feature == name]
        for name in CATEGORICAL_FEATURES
    }

"""Analysis configuration and default values."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import astuple, dataclass, field
from datetime import date
from typing import Any

# Weight of each metal in the raw-material index.
METAL_WEIGHTS = {
    "aluminum_usd_ton": 0.45,
    "copper_usd_ton": 0.30,
    "iron_ore_usd_ton": 0.25,
}

# Fraction above the expected price at which a quote is flagged as overpriced.
OVERPRICE_THRESHOLD = 0.10

WEIGHT_SUM_TOLERANCE = 1e-5


@dataclass(frozen=True)
class AnalysisWindow:
    """A range of consecutive months to analyze. Indices are rebased to 100 in the first month."""

    start: date = date(2022, 1, 1)
    n_months: int = 36

    def __post_init__(self) -> None:
        if self.start.day != 1 or self.n_months < 1:
            raise ValueError(
                "A window starts on the first of a month and spans at least one month"
            )

    @property
    def end(self) -> date:
        """First day of the last month."""
        year_offset, month_index = divmod(self.start.month - 1 + self.n_months - 1, 12)
        return date(self.start.year + year_offset, month_index + 1, 1)


@dataclass(frozen=True)
class ScoreWeights:
    """Weight of each dimension in a supplier's final score. Weights are never rescaled."""

    cost_competitiveness: float = 0.30
    delivery_reliability: float = 0.25
    quality_performance: float = 0.20
    risk_exposure: float = 0.15
    sustainability: float = 0.10

    def __post_init__(self) -> None:
        total = sum(astuple(self))
        if not math.isclose(total, 1.0, rel_tol=0.0, abs_tol=WEIGHT_SUM_TOLERANCE):
            raise ValueError(f"The five score weights add up to {total} instead of 1")


@dataclass(frozen=True)
class CostModel:
    """Should-cost coefficients shared by all components."""

    scale_elasticity: float = 0.06
    standard_volume: float = 1000.0
    fx_beta_foreign: float = 0.28
    fx_beta_eur: float = 0.04
    landed_beta: float = 0.06
    standard_distance_km: float = 5000.0
    freight_rate: float = 0.018
    lowest_factor: float = 0.30


@dataclass(frozen=True)
class ModelSettings:
    """Train/test split settings and hyperparameters for the tree models.

    Numeric features are split at one of ``max_bins`` quantiles. If ``overlap_boosting`` is off,
    boosted trees are trained sequentially, which takes one pass per level instead of one per tree.
    """

    seed: int = 42
    test_share: float = 0.2
    max_bins: int = 64
    forest_trees: int = 300
    forest_depth: int = 8
    forest_min_leaf_rows: int = 2
    boosting_trees: int = 400
    boosting_depth: int = 3
    learning_rate: float = 0.05
    boosting_subsample: float = 0.9
    overlap_boosting: bool = True

    def __post_init__(self) -> None:
        forest_params = self.forest_trees, self.forest_depth, self.forest_min_leaf_rows
        if (
            min(self.max_bins, *forest_params, self.boosting_trees, self.boosting_depth)
            < 1
        ):
            raise ValueError(
                "Numbers of bins, trees, levels and leaf rows must be at least 1"
            )


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a run of the six-stage pipeline.

    ``series_files`` and ``quote_files`` are directories of CSV files to read instead of the
    ``market_series`` and ``supplier_quotes`` tables. ``backup_series_files`` is the fallback for
    corrupt or missing series files.
    """

    data_dir: str
    output_dir: str
    series_files: str | None = None
    quote_files: str | None = None
    backup_series_files: str | None = None
    window: AnalysisWindow = AnalysisWindow()
    metal_weights: Mapping[str, float] = field(default_factory=METAL_WEIGHTS.copy)
    score_weights: ScoreWeights = ScoreWeights()
    models: ModelSettings = ModelSettings()

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> RunConfig:
        """Build a config from a nested dict, such as parsed TOML. Unknown keys raise an error."""
        sections = {
            "window": AnalysisWindow(**settings.get("window", {})),
            "score_weights": ScoreWeights(**settings.get("score_weights", {})),
            "models": ModelSettings(**settings.get("models", {})),
        }
        return cls(**{**settings, **sections})

"""Queries that score the suppliers and report on the results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quotelens.config import ScoreWeights
from quotelens.models.price_levels import estimate_price_levels
from quotelens.models.segments import segment_suppliers
from quotelens.operators import rescoring, scorecard, sourcing, supplier_reports
from quotelens.operators.features import with_order_value
from quotelens.operators.frontier import compute_pareto_frontier
from quotelens.operators.scorecard import DECISION_COLUMNS, SCORE_COLUMNS, SUPPLIER_KEY
from quotelens.plans.preparation import LOG_TABLES, QuoteLog
from quotelens.plans.scoring import SCORECARD_TABLES, publish_scorecard
from quotelens.sources.fingerprints import publishing
from quotelens.sources.inputs import read_table

logger = logging.getLogger(__name__)


def supplier_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: ScoreWeights = ScoreWeights(),
) -> DataFrame:
    """Publish every supplier's score from 0 to 100, its category and the recommended action."""
    with publishing(
        spark, data_dir, LOG_TABLES, output_dir, *SCORECARD_TABLES
    ) as output:
        publish_scorecard(_load_priced_quotes(spark, data_dir), output, weights)
    return output.read("supplier_scorecard_exact")


def supplier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes by supplier into mean metrics, quote count and spend."""
    return scorecard.aggregate_by_supplier(_load_priced_quotes(spark, data_dir))


def dimension_scores(
    spark: SparkSession, data_dir: str, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Return each supplier's cost, delivery, quality, risk, sustainability and composite scores."""
    scored_suppliers = scorecard.assess_suppliers(
        _load_priced_quotes(spark, data_dir), weights
    )
    return scored_suppliers.select(
        *SUPPLIER_KEY, *SCORE_COLUMNS, "final_supplier_score"
    )


def supplier_decisions(
    spark: SparkSession, data_dir: str, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Return each supplier's category and recommended action."""
    scored_suppliers = scorecard.assess_suppliers(
        _load_priced_quotes(spark, data_dir), weights
    )
    return scored_suppliers.select(*SUPPLIER_KEY, *DECISION_COLUMNS)


def decision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suppliers by category and by recommended action."""
    return supplier_reports.count_decisions(_build_scorecard(spark, data_dir))


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's mean score on the five dimensions."""
    return supplier_reports.profile_categories(_build_scorecard(spark, data_dir))


def category_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supplier count and spend share by category."""
    return supplier_reports.compute_spend_shares(
        _build_scorecard(spark, data_dir), by="supplier_category"
    )


def action_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supplier count and spend share by recommended action."""
    return supplier_reports.compute_spend_shares(
        _build_scorecard(spark, data_dir), by="recommended_action"
    )


def country_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize supplier scores and spend share by country."""
    return supplier_reports.compute_spend_shares(
        _build_scorecard(spark, data_dir), by="country"
    )


def archetype_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate buyer-assigned supplier archetypes against scorecard categories."""
    register = read_table(spark, data_dir, "supplier_register")
    return supplier_reports.categories_by_archetype(
        _build_scorecard(spark, data_dir), register
    )


def archetype_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between scorecard categories and buyer-assigned archetypes."""
    register = read_table(spark, data_dir, "supplier_register")
    return supplier_reports.agreement_with_archetypes(
        _build_scorecard(spark, data_dir), register
    )


def cost_reliability_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each supplier to a cost-reliability quadrant."""
    return supplier_reports.quadrants(_build_scorecard(spark, data_dir))


def risk_spend_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's risk and score, with its spend relative to the category maximum."""
    return supplier_reports.spend_exposure(_build_scorecard(spark, data_dir))


def top_bottom_suppliers(
    spark: SparkSession, data_dir: str, best: int = 10, worst: int = 5
) -> DataFrame:
    """Return the highest- and lowest-scoring suppliers with their recommended actions."""
    return supplier_reports.best_and_worst(
        _build_scorecard(spark, data_dir), best, worst
    )


def renegotiation_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each renegotiation target's premium over the median price, by component."""
    quotes = _load_priced_quotes(spark, data_dir)
    return supplier_reports.compute_renegotiation_savings(
        quotes, scorecard.build_scorecard(quotes)
    )


def high_risk_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend with high-risk suppliers by country and component."""
    quotes = _load_priced_quotes(spark, data_dir)
    return supplier_reports.high_risk_spend(quotes, scorecard.build_scorecard(quotes))


def dependency_reduction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan and cost a volume reallocation from dependency-reduction targets to better suppliers."""
    quotes = _load_priced_quotes(spark, data_dir)
    return sourcing.reallocate_volume(quotes, scorecard.build_scorecard(quotes))


def supplier_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each component's five-score Pareto frontier and replacements for dominated suppliers."""
    quotes = _load_priced_quotes(spark, data_dir)
    return compute_pareto_frontier(quotes, scorecard.build_scorecard(quotes))


def award_savings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missed savings on awards where a competing quote was cheaper and at least as good."""
    return sourcing.compute_missed_savings(
        with_order_value(QuoteLog.read(spark, data_dir).valid)
    )


def scorecard_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore and rank all suppliers under each valid weight scenario."""
    scenarios = read_table(spark, data_dir, "weight_scenarios")
    valid_scenarios, rejected_names = rescoring.validate_scenarios(scenarios)
    for name in rejected_names:
        logger.warning(
            "Scenario %r is refused: it needs five weights that add up to 1", name
        )
    scores = scorecard.with_dimension_scores(supplier_rollup(spark, data_dir))
    return rescoring.score_scenarios(scores, valid_scenarios)


def yearly_scorecard(
    spark: SparkSession, data_dir: str, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Score suppliers by year and include their prior-year score and category."""
    return rescoring.score_by_year(_load_priced_quotes(spark, data_dir), weights)


def component_shortlist(
    spark: SparkSession,
    data_dir: str,
    weights: ScoreWeights = ScoreWeights(),
    length: int = 10,
) -> DataFrame:
    """Return the top suppliers for each component, scored against their direct competitors."""
    return rescoring.shortlist_suppliers(
        _load_priced_quotes(spark, data_dir), weights, length
    )


def supplier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's mean on-time delivery rate, defect rate, lead time and risk."""
    return supplier_reports.compute_operating_kpis(QuoteLog.read(spark, data_dir).valid)


def region_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean external risk of quotes by sourcing region."""
    return supplier_reports.risk_by_region(QuoteLog.read(spark, data_dir).valid)


def supplier_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each supplier's price level, controlling for component and month."""
    return estimate_price_levels(QuoteLog.read(spark, data_dir).valid)


def supplier_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 6
) -> DataFrame:
    """Segment suppliers by clustering the five dimension scores, without predefined rules."""
    scores = scorecard.with_dimension_scores(supplier_rollup(spark, data_dir))
    return segment_suppliers(scores, n_segments)


def _load_priced_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return QuoteLog.read(spark, data_dir).priced


def _build_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.build_scorecard(_load_priced_quotes(spark, data_dir))

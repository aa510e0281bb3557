"""Pareto frontier of suppliers over five scores, with a replacement for each dominated supplier.

To avoid an all-pairs comparison, each iteration compares suppliers with a short list of leaders:
the top-ranked remaining replacement candidates per component. This resolves nearly all suppliers
and prunes candidates that the leaders would always outrank. Only suppliers on or near the frontier
remain for later iterations, so the cost scales with the size of the frontier.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.operators.joins import join_dimension, broadcast_if_small
from quotelens.operators.ordering import top_n_per_group
from quotelens.operators.scorecard import SCORE_COLUMNS, SUPPLIER_KEY
from quotelens.session import materialize

# The leader count doubles each iteration, as fewer suppliers remain to be compared.
INITIAL_LEADER_COUNT = 256
_MAX_LEADER_COUNT = 8_192

_DISPLAY_COLUMNS = [*SUPPLIER_KEY, "final_supplier_score"]
_RANK_ORDER = f"final_supplier_score DESC, {', '.join(SUPPLIER_KEY)}"
_RIVAL_NO_SCORE_LOWER = " AND ".join(
    f"rival.{score} >= {score}" for score in SCORE_COLUMNS
)
_RIVAL_ANY_SCORE_HIGHER = " OR ".join(
    f"rival.{score} > {score}" for score in SCORE_COLUMNS
)


def compute_pareto_frontier(
    quotes: DataFrame, scorecard: DataFrame, n_leaders: int = INITIAL_LEADER_COUNT
) -> DataFrame:
    """Return ``is_frontier`` and any replacement for each component's fully scored suppliers.

    A rival has a different ``supplier_id`` and dominates a supplier if none of its scores is lower
    and at least one is higher. The replacement is the dominating rival with the highest final
    score, with ties broken by id, name and country. ``n_leaders`` affects the number of iterations
    but not the result.
    """
    scored = scorecard.select(*_DISPLAY_COLUMNS, *SCORE_COLUMNS).dropna(
        subset=SCORE_COLUMNS
    )
    offers = quotes.select("component_type", *SUPPLIER_KEY).distinct()
    scored_offers = offers.join(broadcast_if_small(scored), SUPPLIER_KEY)
    remaining = materialize(
        with_derived_columns(scored_offers, is_unbeaten="true", may_replace="true"),
        "entrants",
    )
    null_rival = f"IF(false, struct({', '.join(scored.columns)}), NULL)"

    dominated_dfs = []
    while not (candidates := remaining.filter("may_replace")).isEmpty():
        remaining = materialize(
            _with_dominating_rival(remaining, _select_leaders(candidates, n_leaders)),
            "entrants",
        )
        dominated_dfs.append(remaining.filter("rival IS NOT NULL"))
        remaining = remaining.filter("is_unbeaten OR may_replace").drop("rival")
        n_leaders = min(2 * n_leaders, _MAX_LEADER_COUNT)
    return reduce(
        DataFrame.unionByName,
        dominated_dfs,
        with_derived_columns(remaining, rival=null_rival),
    ).selectExpr(
        "component_type",
        *_DISPLAY_COLUMNS,
        "rival IS NULL AS is_frontier",
        *(f"rival.{name} AS replacement_{name}" for name in SUPPLIER_KEY),
        "rival.final_supplier_score AS replacement_score",
    )


def _select_leaders(candidates: DataFrame, n_leaders: int) -> DataFrame:
    """Collect each component's top candidates into a ``leaders`` array, sorted best first."""
    top_candidates = top_n_per_group(
        candidates, ["component_type"], _RANK_ORDER, n_leaders, "place"
    )
    entry_expr = f"struct(place, struct({', '.join([*_DISPLAY_COLUMNS, *SCORE_COLUMNS])}) AS rival)"
    leaders = aggregate(
        top_candidates,
        ["component_type"],
        leaders=f"sort_array(collect_list({entry_expr})).rival",
    )
    return materialize(leaders, "leaders")


def _with_dominating_rival(suppliers: DataFrame, leaders: DataFrame) -> DataFrame:
    """Add the first dominating leader as ``rival`` for each supplier not already dominated.

    A leader with no score lower than a supplier's also dominates everyone that supplier dominates,
    except those sharing the leader's id. The supplier is therefore pruned as a replacement if such
    leaders have two distinct ids or include its own. Every leader meets this condition itself, so
    none is selected twice.
    """
    joined = join_dimension(
        suppliers, leaders, "component_type", "left", spread_by=SUPPLIER_KEY
    )
    compared = with_derived_columns(
        joined, above=f"filter(leaders, rival -> {_RIVAL_NO_SCORE_LOWER})"
    ).drop("leaders")
    dominates = f"rival.supplier_id != supplier_id AND ({_RIVAL_ANY_SCORE_HIGHER})"
    outranks = (
        "rival.supplier_id = supplier_id OR rival.supplier_id != above[0].supplier_id"
    )
    evaluated = with_derived_columns(
        compared,
        rival=f"IF(is_unbeaten, get(filter(above, rival -> {dominates}), 0), NULL)",
        may_replace=f"may_replace AND NOT exists(above, rival -> {outranks})",
    )
    return with_derived_columns(
        evaluated, is_unbeaten="is_unbeaten AND rival IS NULL"
    ).drop("above")

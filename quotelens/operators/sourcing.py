"""Sourcing analysis: volume reallocation between suppliers and missed savings on awarded quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.numeric import double
from quotelens.operators import offers
from quotelens.operators.cleaning import PRICE_FLOOR
from quotelens.operators.gap_fill import with_carry_values
from quotelens.operators.joins import broadcast_if_small, with_group_aggregates
from quotelens.operators.ordering import top_n_per_group, with_running_total
from quotelens.operators.scorecard import (
    BACKUP,
    DEVELOP,
    PRIORITIZE,
    REDUCE,
    SUPPLIER_KEY,
)
from quotelens.session import materialize

# Grouping key for competing quotes, and the approximate rows per side (awarded, losing) in a task.
_COMPETITION_KEY = ["component_type", "contract_type", "date"]
ROWS_PER_PART = 250_000


def reallocate_volume(quotes: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Reallocate volume per component from suppliers marked ``REDUCE`` to ones with spare capacity.

    Sources (``giver``) are ordered worst score first and targets (``taker``) best first, and the
    nth unit moved fills the nth unit of spare capacity. Both queues share one cumulative volume
    axis. Each start offset begins a new source-target pair, so a sort replaces a cross join.
    """
    queues = _build_allocation_queues(quotes, scorecard)
    supplier_struct = (
        f"struct(component_type, {', '.join(SUPPLIER_KEY)}, cost, start + units AS end)"
    )
    boundaries = aggregate(
        queues,
        ["component_type", "start"],
        giver=f"max(IF(gives, {supplier_struct}, NULL))",
        taker=f"max(IF(gives, NULL, {supplier_struct}))",
    )
    sides = ["giver", "taker"]
    carried = with_carry_values(
        materialize(boundaries, "starts"), sides, ["component_type", "start"]
    )
    pairs = with_derived_columns(
        carried, **{side: f"coalesce({side}, _carry_{side})" for side in sides}
    )
    transfers = pairs.filter(
        "giver.component_type = component_type AND giver.end > start"
    )
    return with_derived_columns(
        transfers, volume="bigint(least(giver.end, taker.end) - start)"
    ).selectExpr(
        "component_type",
        *(f"giver.{name} AS from_{name}" for name in SUPPLIER_KEY),
        *(f"taker.{name} AS to_{name}" for name in SUPPLIER_KEY),
        "volume",
        "volume * (taker.cost - giver.cost) AS cost_change",
    )


def _build_allocation_queues(quotes: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Return source and target suppliers with their ``units``, queue offset ``start`` and ``cost``.

    Each target queue ends with a sentinel row of unlimited capacity that absorbs unallocated volume.
    """
    spare_capacity = "floor(order_volume * (1 - supplier_capacity_utilization))"
    costed_volume = "sum(IF(landed_unit_cost IS NULL, NULL, double(order_volume)))"
    totals = aggregate(
        quotes.filter("order_volume IS NOT NULL"),
        ["component_type", *SUPPLIER_KEY],
        volume="sum(order_volume)",
        room=f"sum({spare_capacity})",
        cost=f"sum(order_volume * landed_unit_cost) / {costed_volume}",
    )
    roles = scorecard.filter(
        scorecard.recommended_action.isin(REDUCE, PRIORITIZE, DEVELOP, BACKUP)
    )
    roles = roles.selectExpr(
        *SUPPLIER_KEY,
        f"recommended_action = '{REDUCE}' AS gives",
        "final_supplier_score",
    )
    suppliers = with_derived_columns(
        totals.join(broadcast_if_small(roles), SUPPLIER_KEY),
        units="IF(gives, volume, room)",
        turn="IF(gives, 1, -1) * final_supplier_score",
        is_nobody="false",
    )
    suppliers = materialize(suppliers.filter("units > 0"), "parties")
    sentinels = with_derived_columns(
        suppliers.select("component_type").distinct(), gives="false", is_nobody="true"
    )
    queue_key = ["component_type", "gives"]
    entries = suppliers.unionByName(sentinels, allowMissingColumns=True)
    order_by = [*queue_key, "is_nobody", "turn", *SUPPLIER_KEY]
    with_offsets = with_running_total(entries, order_by, "units", "start")
    return with_derived_columns(
        with_group_aggregates(with_offsets, queue_key, head="min(start)"),
        start="start - head",
    )


def compute_missed_savings(
    quotes: DataFrame, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Match each awarded quote to its cheapest eligible losing quote and compute the missed saving.

    An eligible quote comes from another supplier for the same component, contract type and month.
    It must have a lower landed cost, and on-time and defect rates that are at least as good.

    The awarded and losing quotes of each group are salted into parts of about ``rows_per_part``
    rows. Each losing part is pruned to its candidate offers before pairing with the awarded parts.
    """
    columns = ["row_no", "quote_id", "order_volume", "final_awarded"]
    required_columns = [
        "supplier_id",
        *_COMPETITION_KEY,
        offers.ON_TIME,
        offers.DEFECTS,
        offers.COST,
    ]
    valid_quotes = quotes.filter(
        f"unit_price > {double(PRICE_FLOOR)} AND final_awarded IN (0, 1)"
    )
    valid_quotes = materialize(
        valid_quotes.select(*columns, *required_columns).dropna(
            subset=required_columns
        ),
        "decided",
    )
    awards_and_candidates = valid_quotes.filter("final_awarded = 1").union(
        _find_candidate_offers(valid_quotes, rows_per_part)
    )
    part_counts = aggregate(
        awards_and_candidates,
        _COMPETITION_KEY,
        n_won=f"ceil(count_if(final_awarded = 1) / {rows_per_part})",
        n_lost=f"ceil(count_if(final_awarded = 0) / {rows_per_part})",
    )
    part_counts = materialize(part_counts.filter("n_won > 0 AND n_lost > 0"), "parts")
    replicated = with_derived_columns(
        awards_and_candidates.join(broadcast_if_small(part_counts), _COMPETITION_KEY),
        own="pmod(xxhash64(row_no), IF(final_awarded = 1, n_won, n_lost))",
        other="explode(sequence(0, IF(final_awarded = 1, n_lost, n_won) - 1))",
    )
    tile_id = (
        "IF(final_awarded = 1, own * n_lost + other, other * n_lost + own) AS tile"
    )
    alternative_columns = {f"alternative_{name}": name for name in offers.OFFER_COLUMNS}
    schema = with_derived_columns(
        valid_quotes.select(*offers.AWARD_COLUMNS, "order_volume"),
        **alternative_columns,
    ).schema
    tiles = replicated.selectExpr(*valid_quotes.columns, tile_id).groupBy(
        *_COMPETITION_KEY, "tile"
    )
    best_matches = tiles.applyInArrow(offers.cheaper_alternatives, schema)
    if not part_counts.filter("n_lost > 1").isEmpty():
        order_by = "alternative_landed_unit_cost, alternative_row_no"
        best_matches = top_n_per_group(best_matches, ["row_no"], order_by, 1, "place")
    saving = "(landed_unit_cost - alternative_landed_unit_cost) * order_volume AS missed_saving"
    return best_matches.selectExpr(*offers.AWARD_COLUMNS, *alternative_columns, saving)


def _find_candidate_offers(quotes: DataFrame, rows_per_part: int) -> DataFrame:
    """Prune losing quotes to a subset that includes the best alternative to any quote in the group."""
    losing_quotes = with_derived_columns(
        quotes.filter("final_awarded = 0"), quote_id="string(NULL)"
    )
    with_part_counts = with_group_aggregates(
        losing_quotes, _COMPETITION_KEY, n_parts=f"ceil(count(*) / {rows_per_part})"
    )
    salted = with_part_counts.selectExpr(
        *quotes.columns, "pmod(xxhash64(row_no), n_parts) AS part"
    )
    candidates = salted.groupBy(*_COMPETITION_KEY, "part").applyInArrow(
        offers.unbeaten_offers, salted.schema
    )
    return materialize(candidates.drop("part"), "offers")

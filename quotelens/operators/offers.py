"""The cheapest offers that are no worse than a quote, among the competing quotes of one task."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks get this code with their closure, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ON_TIME = "on_time_delivery_rate"
DEFECTS = "defect_rate"
COST = "landed_unit_cost"

# What is reported of an awarded quote, and of its alternative.
AWARD_COLUMNS = ["row_no", "quote_id", "supplier_id", "component_type", "date", COST]
OFFER_COLUMNS = ["row_no", "supplier_id", COST]

_CHEAPEST_FIRST = [(COST, "ascending"), ("row_no", "ascending")]


def unbeaten_offers(losing: pa.Table) -> pa.Table:
    """Drop losing quotes that nobody would choose, because better ones are open to everybody."""
    offers = losing.sort_by(_CHEAPEST_FIRST)
    first, second = _find_two_best_offers(offers, offers)
    own = np.arange(len(offers))
    return offers.filter((first == own) | (second == own))


def cheaper_alternatives(quotes: pa.Table) -> pa.Table:
    """Each awarded quote beside a rival's cheapest losing quote that is no worse, if cheaper."""
    awarded = quotes.filter(pc.equal(quotes["final_awarded"], 1))
    offers = quotes.filter(pc.equal(quotes["final_awarded"], 0)).sort_by(
        _CHEAPEST_FIRST
    )
    first, second = (
        pa.array(own, mask=own == len(offers))
        for own in _find_two_best_offers(offers, awarded)
    )
    is_own = pc.equal(offers["supplier_id"].take(first), awarded["supplier_id"])
    best = offers.select(OFFER_COLUMNS).take(pc.if_else(is_own, second, first))
    pairs = awarded.select([*AWARD_COLUMNS, "order_volume"])
    for name in OFFER_COLUMNS:
        pairs = pairs.append_column(f"alternative_{name}", best[name])
    return pairs.filter(pc.less(best[COST], awarded[COST]))


def _find_two_best_offers(
    offers: pa.Table, asking: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Per asking quote, the first offer that is no worse, and the first of another supplier.

    Both are places in ``offers``, with its length for none. No pair of quotes is formed. The
    punctuality rates are ranked, and the ranks up to an asked one are the union of one aligned band
    per set bit of that rank. Within a band, the best offers by defect rate are a running minimum.
    """
    none = len(offers)
    suppliers = np.append(
        offers["supplier_id"].combine_chunks().dictionary_encode().indices, -1
    )
    rates, ranks = np.unique(-offers[ON_TIME].to_numpy(), return_inverse=True)
    reaches = np.searchsorted(rates, -asking[ON_TIME].to_numpy(), "right")
    by_defects = np.argsort(np.append(offers[DEFECTS], asking[DEFECTS]), kind="stable")
    ranks = np.append(ranks, reaches).astype(np.min_scalar_type(len(rates)))[by_defects]

    def beaten(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.where(
            suppliers[one] != suppliers[other], np.maximum(one, other), none
        )

    first, second = np.full((2, len(asking)), none)
    for bit in range(len(rates).bit_length()):
        members = np.flatnonzero((ranks >> bit & 1) == (by_defects >= none))
        bands = ranks[members] >> bit >> 1
        order = np.argsort(bands, kind="stable")
        rows = by_defects[members[order]]
        drops = bands[order].astype(np.int64) * (none + 1)

        # Each band is moved below those before it, so that a running minimum starts afresh there.
        # Whenever two suppliers' offers meet, the worse one is noted. The best of those is the best
        # offer of any supplier other than the leader.
        places = np.minimum(rows, none)
        leaders = np.minimum.accumulate(places - drops) + drops
        before = np.where(np.diff(drops, prepend=-1) > 0, none, np.roll(leaders, 1))
        seconds = np.minimum.accumulate(beaten(places, before) - drops) + drops

        asks = np.flatnonzero(rows >= none)
        asked, leaders = rows[asks] - none, leaders[asks]
        second[asked] = np.min(
            [second[asked], seconds[asks], beaten(first[asked], leaders)], 0
        )
        first[asked] = np.minimum(first[asked], leaders)
    return first, second

"""Like-for-like price levels: ln(price) = supplier effect + component-month effect.

The number of suppliers is unbounded, but the cells (component and month) are bounded by the
catalogue and the calendar. The supplier effects are therefore eliminated, and the reduced system
for the cell effects is solved by conjugate gradients. Each iteration is one Spark pass over the
edges of the supplier-cell graph, and only one value per cell is collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit

from quotelens.functions.frames import aggregate, with_derived_columns
from quotelens.functions.numeric import double
from quotelens.operators.cleaning import PRICE_FLOOR
from quotelens.operators.joins import materialize_and_broadcast_if_small
from quotelens.session import materialize
from quotelens.sizing import choose_num_partitions

_CELL_KEY = ["component_type", "date"]
_SUPPLIER_WINDOW = "OVER (PARTITION BY supplier_id)"

# Convergence threshold for the largest mean residual of any cell, in log points.
_TOLERANCE = 1e-10

# One iteration per cell suffices in exact arithmetic; well-connected markets need a dozen in total.
_MAX_STEPS_PER_CELL = 10


def estimate_price_levels(quotes: DataFrame) -> DataFrame:
    """Estimate one ``price_level`` per supplier id; 1.05 means 5% more expensive than its peers.

    Peers are all suppliers that are connected through shared cells. The supplier effects average
    zero over their quotes.
    """
    supplier_cells = _aggregate_supplier_cells(quotes)
    edges = _assign_cell_ids(supplier_cells)
    by_supplier = edges.repartition(
        choose_num_partitions(supplier_cells), "supplier_id"
    )
    by_supplier = by_supplier.sortWithinPartitions("supplier_id").persist()
    try:
        effects = _solve_cell_effects(by_supplier)
    finally:
        by_supplier.unpersist()
    return aggregate(
        edges.withColumn("cell_effect", _lookup_by_cell(effects)),
        ["supplier_id"],
        n_quotes="sum(n)",
        price_level="exp(sum(n * (log_price - cell_effect)) / sum(n))",
    )


def _aggregate_supplier_cells(quotes: DataFrame) -> DataFrame:
    """Aggregate by supplier and cell, which caps each supplier's rows at the number of cells."""
    valid_quotes = quotes.filter(
        f"date IS NOT NULL AND unit_price > {double(PRICE_FLOOR)}"
    )
    supplier_cells = aggregate(
        valid_quotes,
        ["supplier_id", *_CELL_KEY],
        n="count(*)",
        log_price="avg(ln(unit_price))",
    )
    return materialize(supplier_cells, "links")


def _assign_cell_ids(supplier_cells: DataFrame) -> DataFrame:
    """Replace component and month with a zero-based ``cell`` id."""
    cell_id_sql = f"row_number() OVER (ORDER BY {', '.join(_CELL_KEY)}) - 1"
    cells = with_derived_columns(
        supplier_cells.select(*_CELL_KEY).distinct(), cell=cell_id_sql
    )
    return supplier_cells.join(
        materialize_and_broadcast_if_small(cells), _CELL_KEY
    ).drop(*_CELL_KEY)


def _solve_cell_effects(edges: DataFrame) -> np.ndarray:
    counts, log_totals, rhs = _sum_per_cell(
        edges, "n", "n * log_price", _demeaned_total_sql("log_price")
    )
    if not len(counts):
        return counts

    def matvec(effects: np.ndarray) -> np.ndarray:
        return _sum_per_cell(
            edges.withColumn("effect", _lookup_by_cell(effects)),
            _demeaned_total_sql("effect"),
        )[0]

    effects = _solve_conjugate_gradient(
        matvec, rhs, start=log_totals / counts, scale=counts
    )
    _, labels = np.unique(
        _find_connected_components(edges, len(counts)), return_inverse=True
    )
    residual_totals = np.bincount(labels, log_totals - counts * effects)
    return effects + (residual_totals / np.bincount(labels, counts))[labels]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    start: np.ndarray,
    scale: np.ndarray,
) -> np.ndarray:
    """Solve a positive semi-definite system, preconditioned by ``scale``."""
    solution = start
    residual = rhs - matvec(start)
    direction = residual / scale
    for _ in range(_MAX_STEPS_PER_CELL * len(start)):
        if np.abs(residual / scale).max() <= _TOLERANCE:
            return solution
        product = matvec(direction)
        squared_norm = residual @ (residual / scale)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / scale
            + (residual @ (residual / scale)) / squared_norm * direction
        )
    raise RuntimeError("The price levels did not converge")


def _find_connected_components(edges: DataFrame, n_cells: int) -> np.ndarray:
    """Label each cell with the lowest cell id reachable through shared suppliers.

    Each pass merges every group into its lowest neighbour, so the number of passes is logarithmic.
    """
    labels = np.arange(n_cells)
    while labels.any():
        labelled = edges.withColumn("own", _lookup_by_cell(labels).cast("int"))
        candidates = with_derived_columns(
            labelled, lowest=f"min(own) {_SUPPLIER_WINDOW}"
        ).filter("lowest < own")
        merges = aggregate(candidates, ["own"], lowest="min(lowest)").toArrow()
        if not merges.num_rows:
            break
        labels[merges["own"].to_numpy()] = merges["lowest"].to_numpy()
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _demeaned_total_sql(value: str) -> str:
    """Return SQL for an edge's total of ``value`` after subtracting its supplier's mean."""
    return f"n * ({value} - sum(n * {value}) {_SUPPLIER_WINDOW} / sum(n) {_SUPPLIER_WINDOW})"


def _sum_per_cell(edges: DataFrame, *terms: str) -> list[np.ndarray]:
    exprs = {f"term_{i}": term for i, term in enumerate(terms)}
    sums = aggregate(
        with_derived_columns(edges, **exprs),
        ["cell"],
        **{name: f"sum({name})" for name in exprs},
    )
    table = sums.toArrow().sort_by("cell")
    return [table[name].to_numpy() for name in exprs]


def _lookup_by_cell(values: np.ndarray) -> Column:
    """Index ``values`` by each row's cell id, using one literal that is parsed once at plan time."""
    return from_json(lit(json.dumps(values.tolist())), "array<double>")[col("cell")]

"""Generate test copies of the input tables with synthetic key skew and edge-case values."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quotelens.schemas import DOUBLE, INPUT_TABLES, LONG, QUOTE_FIELDS, STRING

_EDGE_CASE_VALUES = {
    STRING: [None, "", " ", 'a "b", c\\', "two\r\nlines", "\U0001f697", "Ａ", "nan"],
    LONG: [None, 0, -7, 13, 123_456],
    DOUBLE: [None, math.nan, math.inf, -math.inf, 0.0, -3.5],
}


def write_edge_case_tables(source: str, target: Path) -> None:
    """Write shuffled, corrupted copies of the inputs, with about a third of rows per hot key."""
    draw = random.Random(7)
    corruptors = {
        "supplier_quotes": _corrupt_quote,
        "supplier_register": _corrupt_supplier,
        "market_series": _corrupt_observation,
    }
    for name in INPUT_TABLES:
        original = pq.read_table(f"{source}/{name}.parquet")
        rows = original.to_pylist()
        if corrupt := corruptors.get(name):
            rows = [row | corrupt(row, draw) for row in rows]
        draw.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target / f"{name}.parquet"
        )


def _corrupt_quote(quote: dict, draw: random.Random) -> dict:
    overrides = {"row_no": (quote["row_no"] - 1000) * 5_003}
    hot_keys = (
        {"quote_id": "QT-FLOOD"},
        {"supplier_id": "SUP-417", "supplier_name": "Giant", "country": "Germany"},
        {"year": 2023, "month": 10},
    )
    for hot_key in hot_keys:
        if draw.random() < 1 / 3:
            overrides |= hot_key
    for name, data_type in QUOTE_FIELDS.items():
        if draw.random() < 0.02:
            overrides[name] = draw.choice(_EDGE_CASE_VALUES[data_type])
    return overrides


def _corrupt_supplier(_: dict, draw: random.Random) -> dict:
    edge_cases = {
        "country": draw.choice(_EDGE_CASE_VALUES[STRING]),
        "archetype": draw.choice(_EDGE_CASE_VALUES[STRING]),
        "served_components": draw.choice(
            [None, [], [None], ["", "Heat Pump", None, "Heat Pump"]]
        ),
        "base_capacity": draw.choice(_EDGE_CASE_VALUES[DOUBLE]),
        "price_offset": draw.choice(_EDGE_CASE_VALUES[DOUBLE]),
        "quality_offset": draw.choice(_EDGE_CASE_VALUES[DOUBLE]),
    }
    return {name: value for name, value in edge_cases.items() if draw.random() < 0.1}


def _corrupt_observation(_: dict, draw: random.Random) -> dict:
    overrides = {"series_id": "copper_usd_ton"} if draw.random() < 1 / 3 else {}
    if draw.random() < 0.02:
        overrides["feed"] = "Live"
    if draw.random() < 0.02:
        overrides["obs_value"] = draw.choice(
            ["1e999", "-4.37", "+.51", "5.", "0x10", "7\n"]
        )
    if draw.random() < 0.02:
        overrides["obs_date"] = draw.choice(
            ["2022-1-05", "2024-02-29", "1999-12-31", "2022-01-05T"]
        )
    return overrides

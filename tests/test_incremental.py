"""Tests that incremental loads match a full rebuild, even after reruns and failed batches."""

import math

import pytest
from quotelens.plans.incremental import IncrementalQuoteTable
from quotelens.queries.quotes import incremental_quote_load, quote_files_load
from quotelens.queries.quotes_sql import INCREMENTAL_QUOTE_LOAD
from tests.builders import make_catalogues, column, make_quote_log, quotes
from tests.comparing import assert_same_rows

HISTORY = [
    {"month": 1, "energy_cost_index": 90.0, "raw_material_index": None},
    {"month": 2, "energy_cost_index": None, "raw_material_index": None},
    {
        "month": 6,
        "component_type": "Mirror",
        "unit_price": 10.0,
        "raw_material_index": None,
    },
    {"quote_id": "rejected", "unit_price": None, "raw_material_index": None},
    {"quote_id": None, "month": 9, "raw_material_index": None},
]
UPLOADS = [
    [
        {"quote_id": "rejected"},
        {"quote_id": None},
        {"month": 12, "raw_material_index": 77.0},
    ],
    [
        {
            "month": 1,
            "energy_cost_index": 95.0,
            "raw_material_index": 77.0,
            "country": None,
        }
    ],
    [
        {"month": 1, "energy_cost_index": None, "raw_material_index": 77.0}
        | {"component_type": "Mirror", "unit_price": 30.0}
    ],
]


def make_batch_rows(batch_id):
    return [
        {"row_no": 10 * batch_id + offset, "quote_id": f"U{batch_id}-{offset}"}
        | override
        for offset, override in enumerate([HISTORY, *UPLOADS][batch_id])
    ]


def assert_equals_rebuild(spark, table, overrides):
    actual_df = table.read().drop("origin").withColumnRenamed("source_no", "row_no")
    assert_same_rows(
        actual_df.toArrow(), make_quote_log(spark, overrides).processed.toArrow()
    )


def test_skips_committed_batch_and_retries_incomplete_batch_with_new_rows(
    spark, tmp_path
):
    table = IncrementalQuoteTable(spark, str(tmp_path), *make_catalogues(spark))
    history_df = quotes(spark, make_batch_rows(0))
    upload_df = quotes(spark, make_batch_rows(1))
    with pytest.raises(ValueError, match="history must be loaded"):
        table.load_uploads(upload_df)
    assert table.load_history(history_df) and table.load_uploads(upload_df)
    assert not table.load_history(history_df) and not table.load_uploads(upload_df)
    assert table.loaded_through() == 12

    (tmp_path / "table" / "changes" / "batch=1" / "_SUCCESS").unlink()
    assert set(column(table.read(), "origin", order="source_no")) == {"history"}
    assert table.load_uploads(quotes(spark, make_batch_rows(1) + make_batch_rows(2)))
    assert_equals_rebuild(
        spark, table, make_batch_rows(0) + make_batch_rows(1) + make_batch_rows(2)
    )

"""Tests that stored results are reused if and only if their inputs are unchanged."""

import logging
import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from quotelens.config import RunConfig
from quotelens.plans.stages import run_stages
from quotelens.queries import models, runs
from quotelens.sources.fingerprints import content_fingerprint, file_fingerprint
from quotelens.sources.outputs import OutputFolder
from tests.builders import (
    FAST_MODEL_SETTINGS,
    make_market_series,
    quotes,
    write_master_data,
)


def write_quote_log(spark, data_dir, n_quotes):
    overrides = [
        {
            "supplier_id": f"S{n // 10}",
            "lead_time_days": n,
            "unit_price": 10.0 + (n - 20) ** 2,
        }
        for n in range(n_quotes)
    ]
    pq.write_table(
        quotes(spark, overrides).toArrow(), data_dir / "supplier_quotes.parquet"
    )


@pytest.fixture
def folders(spark, tmp_path):
    """Write input tables with 60 quotes and return the input and output directories."""
    write_master_data(spark, tmp_path)
    write_quote_log(spark, tmp_path, 60)
    pq.write_table(
        make_market_series(spark, []).toArrow(), tmp_path / "market_series.parquet"
    )
    return str(tmp_path), f"{tmp_path}/out"


def test_boosting_resumes_only_for_same_rows_and_learning_rate(
    spark, tmp_path, folders, caplog
):
    def train_and_get_start_tree(**overrides):
        caplog.clear()
        with caplog.at_level(logging.INFO, "quotelens.models.boosting"):
            models.price_model_comparison(
                spark, *folders, replace(FAST_MODEL_SETTINGS, **overrides)
            )
        (start_record,) = (
            record for record in caplog.records if record.module == "boosting"
        )
        return start_record.args[0]

    assert train_and_get_start_tree(boosting_trees=3) == 0
    assert train_and_get_start_tree(boosting_trees=4) == 3
    assert train_and_get_start_tree(boosting_trees=4, learning_rate=0.1) == 0
    write_quote_log(spark, tmp_path, 61)
    assert train_and_get_start_tree(boosting_trees=4, learning_rate=0.1) == 0


def test_changed_quote_log_refreshes_reports_and_reuses_indices(
    spark, tmp_path, folders
):
    def count_reported_suppliers():
        tables_df = runs.report_tables(spark, *folders, FAST_MODEL_SETTINGS)
        return tables_df.filter("table_name = 'risk_spend_exposure'").first().n_rows

    assert count_reported_suppliers() == 6
    index_files = set((tmp_path / "out" / "commodity_index").iterdir())
    write_quote_log(spark, tmp_path, 90)
    assert count_reported_suppliers() == 9
    assert OutputFolder(spark, folders[1]).read("fit_summary").first().n_rows == 90
    assert set((tmp_path / "out" / "commodity_index").iterdir()) == index_files


def test_reruns_only_stages_downstream_of_changed_file(spark, tmp_path, folders):
    assert run_stages(spark, RunConfig(*folders), only=[2, 3, 5]) == [2, 3, 5]
    write_quote_log(spark, tmp_path, 61)
    assert run_stages(spark, RunConfig(*folders), only=[2, 3, 5]) == [3, 5]


def test_fingerprints_detect_new_files_and_null_position_but_ignore_row_order(
    spark, tmp_path
):
    fingerprints = [file_fingerprint(spark, f"{tmp_path}/log")]
    for name in ("log/year=1/a", "log/year=2/a"):
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text("x")
        fingerprints.append(file_fingerprint(spark, f"{tmp_path}/log"))
    assert len(set(fingerprints)) == 3

    original_df = quotes(spark, [{"country": "X", "region": None}, {}])
    swapped_df = quotes(spark, [{"country": None, "region": "X"}, {}])
    assert content_fingerprint(original_df.repartition(2)) == content_fingerprint(
        original_df
    )
    assert content_fingerprint(swapped_df) != content_fingerprint(original_df)

"""Tests for quote logs with too many duplicate IDs to list. All quotes are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from quotelens.operators import duplicates, gap_fill
from quotelens.queries import catalogue
from tests.builders import quotes, write_master_data

REPORTS = [
    "scale_economies",
    "rejected_quotes",
    "should_cost_accuracy",
    "market_cost_attribution",
    "supplier_benchmark_gaps",
    "price_elasticities",
    "overpriced_quotes",
    "material_sensitivity",
    "monthly_comovement",
    "quality_report",
]

ROW_NOS = [-(2**63), -65, -64, -1, *range(130), 2**40 + 63, 2**63 - 1]
IDS = {row_no: None if row_no % 7 == 0 else f"Q{row_no % 50}" for row_no in ROW_NOS}


@pytest.fixture
def log(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "_LISTABLE_LOG_SIZE", 0)
    return quotes(spark, [{"row_no": n, "quote_id": IDS[n]} for n in reversed(ROW_NOS)])


def test_detects_duplicates_across_full_row_number_range(log):
    first_row_nos = sorted(
        {IDS[row_no]: row_no for row_no in reversed(ROW_NOS)}.values()
    )
    assert (
        sorted(row.row_no for row in duplicates.first_copies(log).collect())
        == first_row_nos
    )
    flagged_df = duplicates.flag_duplicates(log)
    assert flagged_df.columns == [*log.columns, "is_later_copy"]
    actual = sorted(flagged_df.select("row_no", "is_later_copy").collect())
    assert actual == [(row_no, row_no not in first_row_nos) for row_no in ROW_NOS]


@pytest.mark.parametrize("name", REPORTS)
def test_deduplication_shuffles_only_ids(spark, log, tmp_path, plans, name):
    write_master_data(spark, tmp_path)
    pq.write_table(log.toArrow(), tmp_path / "supplier_quotes.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    catalogue()[name](session, str(tmp_path)).collect()
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    assert shuffle_inputs and not any(
        "row_no" in columns and "unit_price" in columns for columns in shuffle_inputs
    )


def test_fill_gaps_materializes_only_gaps_and_fill_sources(spark_at_scale, monkeypatch):
    def ordered_slices_spy(*args):
        captured_dfs.append(original_ordered_slices(*args))
        return captured_dfs[-1]

    captured_dfs = []
    original_ordered_slices = gap_fill.ordered_slices
    monkeypatch.setattr(gap_fill, "ordered_slices", ordered_slices_spy)
    input_df = spark_at_scale.range(50_000).selectExpr(
        "id * 7 AS row_no",
        "id % 3 AS month",
        "IF(id < 20 OR pmod(xxhash64(id), 50) = 0, NULL, double(id)) AS metal",
        "IF(id < 50 OR pmod(xxhash64(id, 1), 50) = 0, NULL, double(-id)) AS energy",
    )
    filled_df = gap_fill.fill_gaps(input_df, ["metal", "energy"], ["month"])
    actual_pdf, input_pdf = (
        df.sort("month", "row_no").toArrow().to_pandas() for df in (filled_df, input_df)
    )
    assert actual_pdf.equals(input_pdf.ffill().bfill())
    assert captured_dfs[0].count() < 5_000

"""Tests for flagging overpriced quotes after training and from a stored run, on synthetic data."""

from unittest import mock

import pyarrow.parquet as pq

from quotelens.config import ModelSettings
from quotelens.plans import preparation
from quotelens.queries.models import model_overpriced_quotes
from tests.builders import quotes, write_master_data


def test_quote_log_is_cleaned_once_for_training_and_flagging(spark, tmp_path):
    write_master_data(spark, tmp_path)
    quotes_df = quotes(
        spark, [{"order_volume": n, "unit_price": 1.0 + n % 7} for n in range(1, 41)]
    )
    pq.write_table(quotes_df.toArrow(), tmp_path / "supplier_quotes.parquet")
    settings = ModelSettings(forest_trees=2, boosting_trees=2)
    args = spark, str(tmp_path), str(tmp_path / "run"), settings
    with mock.patch.object(
        preparation, "fill_indices", wraps=preparation.fill_indices
    ) as fill_spy:
        flagged = sorted(model_overpriced_quotes(*args).collect())
    assert fill_spy.call_count == 1 and len(flagged) == 40
    assert sorted(model_overpriced_quotes(*args).collect()) == flagged

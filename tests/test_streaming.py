"""Tests for streaming jobs with late-arriving data, restarts and failed micro-batches."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from quotelens.operators.scorecard import build_scorecard
from quotelens.streaming.series import MonthlyMeansJob
from tests.builders import column, make_market_series


def deliver(job, df):
    """Append ``df`` to the input directory, run the job to completion, and return its table."""
    input_dir = f"{job.root}/inbox"
    df.coalesce(1).write.mode("append").parquet(input_dir)
    job.start(input_dir).awaitTermination()
    return job.read()


def deliver_and_fail_before_commit(job, df):
    """Like ``deliver``, but fail after the table is written and before the batch is committed."""
    original_store = job.store

    def store_and_fail(updates_df, batch_id):
        original_store(updates_df, batch_id)
        raise RuntimeError("crash made up for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "store", store_and_fail)
        with pytest.raises(StreamingQueryException, match="crash made up"):
            deliver(job, df)


def test_late_arriving_data_updates_monthly_mean(spark, tmp_path):
    job = MonthlyMeansJob(spark, str(tmp_path))
    initial_rows = [("tin", "live", "2019-03-20", 10), ("tin", "live", "2024-01-05", 1)]
    deliver(job, make_market_series(spark, initial_rows))
    late_rows = [
        ("tin", "live", "2019-03-02", 20),
        ("tin", "live", "2019-03-31", "NaN"),
    ]
    assert sorted(deliver(job, make_market_series(spark, late_rows)).collect()) == [
        ("tin", "live", date(2019, 3, 1), 2, 15.0, date(2019, 3, 20)),
        ("tin", "live", date(2024, 1, 1), 1, 1.0, date(2024, 1, 5)),
    ]


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, tmp_path):
    original_conf = spark.conf.getAll
    make_market_series(spark, [("tin", "live", "2022-01-05", 1)]).write.parquet(
        f"{tmp_path}/inbox"
    )
    MonthlyMeansJob(spark, str(tmp_path)).start(
        f"{tmp_path}/inbox", partitions=2
    ).awaitTermination()
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert len(list((tmp_path / "checkpoint" / "state" / "0").glob("[0-9]"))) == 2
    assert spark.conf.getAll == original_conf

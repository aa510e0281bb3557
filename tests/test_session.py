"""Tests for shared scratch storage and concurrent job execution."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from quotelens.session import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    run_concurrently,
    scratch_scope,
    get_shared_dir,
    with_settings,
)
from quotelens.sources.filesystem import exists


def test_intermediate_tables_are_written_under_configured_checkpoint_dir(
    spark, tmp_path
):
    original_dir = get_shared_dir(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_SETTING, str(tmp_path))
    try:
        materialized_df = materialize(session.range(5), "numbers")
        assert get_shared_dir(session) == get_shared_dir(session)
    finally:
        spark.sparkContext.setCheckpointDir(original_dir)
    assert materialized_df.count() == 5
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_local_session_without_checkpoint_dir_uses_temp_dir():
    context = Mock(master="local[2]", getCheckpointDir=lambda: None)
    get_shared_dir(Mock(sparkContext=context, conf={}))
    assert Path(*context.setCheckpointDir.call_args.args).is_dir()


def test_cluster_session_does_not_fall_back_to_local_dir():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(Mock(sparkContext=context, conf={}))
    context.setCheckpointDir.assert_not_called()


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_scope_deletes_only_its_own_scratch_tables_on_exit(spark):
    unscoped_file = materialize(spark.range(1), "outside").inputFiles()[0]
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, [lambda: materialize(spark.range(1), "in").inputFiles()[0]]
        )
        assert exists(spark, scoped_file)
    assert exists(spark, unscoped_file) and not exists(spark, scoped_file)


def test_keep_transfers_table_ownership_to_enclosing_scope(spark):
    with scratch_scope(spark):
        with scratch_scope(spark) as inner_scope:
            intermediate_df = materialize(spark.range(3), "step")
            result_df = inner_scope.keep(
                materialize(intermediate_df, "result").filter("id > 0")
            )
        assert result_df.count() == 2 and not exists(
            spark, intermediate_df.inputFiles()[0]
        )
    assert not exists(spark, result_df.inputFiles()[0])


def test_free_deletes_only_tables_created_in_scope(spark):
    unscoped_df = materialize(spark.range(1), "outside")
    with scratch_scope(spark) as scope:
        scoped_df = materialize(spark.range(1), "inside")
        scope.free(scoped_df.union(unscoped_df))
        assert unscoped_df.count() == 1 and not exists(spark, scoped_df.inputFiles()[0])


def test_per_dataframe_settings_do_not_leak_into_session(spark):
    df = spark.range(100).repartition("id")
    settings = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.enabled": "false",
    }
    assert with_settings(df, settings).rdd.getNumPartitions() == 5
    assert len(materialize(df, "own", settings).inputFiles()) == 5
    assert len(materialize(df, "plain").inputFiles()) == 1

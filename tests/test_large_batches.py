"""Tests for shuffles in batches too large to broadcast. All rows are synthetic."""

import re

from quotelens.operators.gap_fill import fill_within_periods
from quotelens.sizing import SMALL_TABLE_SETTING


def extract_shuffled_columns(plans):
    return "".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans)))


def with_small_table_threshold(spark, n_bytes):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, n_bytes)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_fill_within_periods_sorts_values_without_struct_wrapping(
    spark_at_scale, plans
):
    records = [(1, 1, None), (2, 1, 5.0), (3, 2, None), (4, 1, None)]
    records += [(5, None, 7.0), (6, None, None)]
    df = spark_at_scale.createDataFrame(
        records, "row_no long, month long, reading double"
    )
    filled_rows = sorted(fill_within_periods(df, ["reading"], ["month"]).collect())
    assert [row.reading for row in filled_rows] == [None, 5, None, 5, 7, 7]
    (sort_plan,) = [plan for plan in plans if "rangepartitioning" in plan]
    assert "struct(" not in sort_plan

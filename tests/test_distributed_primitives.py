"""Tests for quantiles, gap filling, row numbering and joins against single-node references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from quotelens.functions.frames import create_literal_table
from quotelens.operators.gap_fill import fill_gaps
from quotelens.operators.joins import (
    join_dimension,
    semi_join,
    anti_join,
    compute_salt_counts,
    with_group_aggregates,
)
from quotelens.operators.ordering import split_by_range, with_row_number
from quotelens.operators.quantiles import exact_quantiles
from tests.builders import column


def test_quantiles_match_numpy(either_spark):
    rng = np.random.default_rng(3)
    groups = {
        "prices": rng.lognormal(5, 1, 3000).round(2),
        "both signs": np.concatenate(
            [rng.normal(0, 1e-3, 500), [0.0, -0.0, 1e300, -1e300]]
        ),
        "nearly equal": 100 + rng.random(800) * 1e-9,
        "mostly tied": np.concatenate([np.full(900, 7.0), rng.random(301)]),
        "even": np.array([1.0, 2.0, 3.0, 10.0]),
        "single": np.array([4.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_literal_table(
        either_spark, [*rows, ("empty", None)], "name string, x double"
    )
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "high": 1.0}
    actual = exact_quantiles(df, ["name"], "x", **probabilities).collect()
    assert {row.name for row in actual} == set(groups)
    for row in actual:
        expected = np.quantile(groups[row.name], list(probabilities.values()))
        np.testing.assert_allclose(row[1:], expected, rtol=1e-15)
        assert row.median == np.median(groups[row.name])


def test_gap_filling_matches_pandas(either_spark):
    rng = np.random.default_rng(4)
    n_rows = 1500
    pdf = pd.DataFrame(
        {
            "row_no": rng.choice(2_000_000, n_rows, replace=False) - 1_000_000,
            "month": pd.array(
                rng.choice([1, 2, 2, 2, 13, None], n_rows), dtype="Int64"
            ),
            "dense": np.where(rng.random(n_rows) < 0.7, rng.random(n_rows), np.nan),
            "sparse": np.where(rng.random(n_rows) < 0.003, rng.random(n_rows), np.nan),
            "absent": np.nan,
        }
    )
    pdf.loc[pdf.month.eq(1).fillna(False), "sparse"] = np.nan
    columns = ["dense", "sparse", "absent"]
    records = pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)
    schema = "row_no bigint, month bigint, dense double, sparse double, absent double"
    filled_df = fill_gaps(
        create_literal_table(either_spark, records, schema), columns, ["month"]
    )

    expected = (
        pdf.sort_values(["month", "row_no"])
        .set_index("row_no")[columns]
        .ffill()
        .bfill()
    )
    actual = filled_df.toArrow().to_pandas().set_index("row_no")[columns]
    pd.testing.assert_frame_equal(actual.sort_index(), expected.sort_index())


def test_rows_are_numbered_by_code_point_with_nulls_last(either_spark):
    names = ["b", "B", "\U0001f697", "Ａ", "", None, "hot", "hot", "hot"]
    rows = [(names[row_no % len(names)], row_no) for row_no in range(2000)]
    df = create_literal_table(either_spark, rows, "name string, row_no bigint")
    numbered_df = with_row_number(df, ["name", "row_no"], "place")
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    assert sorted(numbered_df.collect(), key=lambda row: row.place) == [
        (*row, position) for position, row in enumerate(sorted_rows, start=1)
    ]


@pytest.mark.parametrize(
    "positions", [[], [5], [-9, -1, 0, 3, 3, 40], [-(2**63), 0, 2**63 - 1]]
)
def test_range_splits_contain_each_row_exactly_once(spark, positions):
    df = create_literal_table(
        spark, [(position,) for position in positions], "row_no bigint"
    )
    splits = [column(split, "row_no") for split in split_by_range(df, "row_no", 3)]
    assert len(splits) == 3
    assert [position for split in splits for position in split] == positions


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark_at_scale, how):
    keys = ["hot", "hot", None, "cold", "unknown", "it's"]
    rows = [(row_no, keys[row_no % len(keys)]) for row_no in range(600)]
    facts_df = create_literal_table(spark_at_scale, rows, "row_no bigint, key string")
    dimension_rows = [("hot", 1), ("cold", 2), ("it's", 3), ("idle", 4)]
    dimension_df = create_literal_table(
        spark_at_scale, dimension_rows, "key string, size bigint"
    )
    salted_df = join_dimension(facts_df, dimension_df, "key", how, spread_by=["row_no"])
    unsalted_df = facts_df.join(dimension_df, "key", how)
    assert (
        salted_df.orderBy("row_no").collect() == unsalted_df.orderBy("row_no").collect()
    )


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark_at_scale, hot_key):
    key_expr = f"IF(id < 18000, {hot_key}, string(id)) AS key"
    facts_df = spark_at_scale.range(20_000).selectExpr("id", key_expr)
    dimension_df = create_literal_table(
        spark_at_scale, [("hot", 1)], "key string, size bigint"
    )
    joined_df = join_dimension(facts_df, dimension_df, "key", "left", spread_by=["id"])
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 6_000


def test_only_hot_keys_are_salted_in_proportion_to_frequency(spark_at_scale):
    key_expr = "CASE WHEN id < 10000 THEN 'half' WHEN id < 12500 THEN 'eighth' ELSE string(id) END"
    facts_df = spark_at_scale.range(20_000).selectExpr(f"{key_expr} AS key")
    assert compute_salt_counts(facts_df, "key") == {"half": 64, "eighth": 16}


def test_semi_and_anti_joins_are_null_safe(either_spark):
    rows = [(1, "a"), (2, None), (3, "c")]
    left_df = create_literal_table(either_spark, rows, "row_no bigint, key string")
    right_df = create_literal_table(
        either_spark, [("a",), ("a",), (None,)], "key string"
    )
    assert column(semi_join(left_df, right_df, ["key"]), "row_no") == [1, 2]
    assert column(anti_join(left_df, right_df, ["key"]), "row_no") == [3]


def test_grouped_and_global_aggregates(either_spark):
    rows = [(1, "a", 2.0), (2, "a", 5.0), (3, "b", None)]
    df = create_literal_table(either_spark, rows, "row_no bigint, key string, x double")
    assert column(with_group_aggregates(df, ["key"], top="max(x)"), "top") == [
        5.0,
        5.0,
        None,
    ]
    assert column(with_group_aggregates(df, [], top="max(x)"), "top") == [5.0, 5.0, 5.0]

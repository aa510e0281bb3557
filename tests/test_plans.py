"""Tests for physical plan properties that cannot be verified from query results alone."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import Observation

from quotelens.operators.cleaning import fill_indices
from quotelens.operators.duplicates import first_copies
from quotelens.operators.joins import broadcast_if_small
from quotelens.operators.ordering import split_by_range, ordered_slices
from quotelens.plans.preparation import QuoteLog, publish_processed
from quotelens.queries import benchmarks, catalogue, suppliers
from quotelens.queries.quotes_sql import DUPLICATE_QUOTE_AUDIT, QUALITY_REPORT
from quotelens.sizing import is_small, choose_num_partitions
from quotelens.sources.inputs import read_table
from quotelens.sources.outputs import OutputFolder
from tests.builders import make_quote_log
from tests.comparing import run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["coverage_grid", "price_driver_screen", "scorecard_scenarios", "should_cost"],
)
def test_plan_has_no_cross_join_or_python_udf(spark, small_data, plan_of, name):
    plan = plan_of(catalogue()[name](spark, small_data))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_broadcasts_only_tables_known_to_be_small(spark, small_data):
    catalog_df = read_table(spark, small_data, "component_catalog")
    large_df = spark.range(10**12)
    assert is_small(catalog_df) and broadcast_if_small(catalog_df) is not catalog_df
    assert (
        not is_small(large_df.groupBy("id").count())
        and broadcast_if_small(large_df) is large_df
    )


def test_only_large_tables_use_all_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    assert (
        choose_num_partitions(session.range(100))
        == spark.sparkContext.defaultParallelism
    )
    assert choose_num_partitions(session.range(10**12)) == 20_000


def test_enrichment_shuffles_only_when_master_data_is_large(
    spark, spark_at_scale, small_data, plan_of
):
    small_plan = plan_of(benchmarks.enrich_quotes(spark, small_data))
    large_plan = plan_of(benchmarks.enrich_quotes(spark_at_scale, small_data))
    assert "hashpartitioning" not in small_plan
    broadcasts = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", large_plan)
    assert all("_salts" in columns for columns in broadcasts)
    assert re.search(r"hashpartitioning\(supplier_id#\d+, _salt", large_plan)


def test_partial_deduplication_runs_before_shuffle(spark_at_scale, small_data, plan_of):
    plan = plan_of(
        first_copies(read_table(spark_at_scale, small_data, "supplier_quotes"))
    )
    assert plan.count("hashpartitioning") == 1
    assert plan.index("1, Partial") < plan.index("hashpartitioning")


def test_region_risk_scan_prunes_unused_columns(either_spark, small_data, plan_of):
    plan = plan_of(suppliers.region_risk(either_spark, small_data))
    (read_schema,) = re.findall(r"ReadSchema: struct<(row_no.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "row_no",
        "quote_id",
        "supplier_id",
        "component_type",
        "country",
        "region",
        "unit_price",
        "risk_score_external",
        "contract_type",
    }


def test_fill_indices_shuffles_only_quotes_with_null_indices(
    spark_at_scale, small_data, plan_of
):
    plan = plan_of(
        fill_indices(read_table(spark_at_scale, small_data, "supplier_quotes"))
    )
    exchanges = re.findall(r"(.*)\n\n\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    (upstream_step,) = [
        upstream for upstream, columns in exchanges if "unit_price" in columns
    ]
    assert upstream_step.startswith("Condition : ((isnull(raw_material_index")


@pytest.mark.parametrize("step", [1, 5_000])
def test_skewed_month_is_sliced_evenly_with_dense_or_sparse_row_numbers(
    spark_at_scale, step
):
    skewed_df = spark_at_scale.range(40_000).selectExpr(
        f"id * {step} AS row_no", "1 AS month"
    )
    sizes = dict(
        ordered_slices(skewed_df, ["month", "row_no"])
        .groupBy("_slice")
        .count()
        .collect()
    )
    assert len(sizes) == 4 and max(sizes.values()) < 14_000


@pytest.mark.parametrize(
    "name", ["processed_quotes", "should_cost", "renegotiation_targets"]
)
def test_large_quote_log_is_deduplicated_once(spark_at_scale, small_data, plans, name):
    catalogue()[name](spark_at_scale, small_data).collect()
    assert sum(plan.count("hashpartitioning(quote_id") for plan in plans) == 1


def test_quality_report_needs_no_extra_scan(either_spark, small_data, plans):
    log = QuoteLog.read(either_spark, small_data)
    report = publish_processed(log, OutputFolder.at(either_spark, None))
    scans = re.findall(
        r"quotes.parquet\]\n(?:Pushed.*\n)?ReadSchema: (.*)", "".join(plans)
    )
    assert sum("supplier_name" in columns for columns in scans) == 1
    assert sum("processed_quotes" in plan for plan in plans) == 0

    for stage, *metrics in run_sql(QUALITY_REPORT, small_data).to_pandas().to_numpy():
        assert list(report[stage].values()) == metrics
    audit = run_sql(DUPLICATE_QUOTE_AUDIT, small_data)
    assert report["duplicates_dropped"] == sum(audit["n_dropped"].to_pylist()) > 0


def test_quality_report_is_complete_when_spark_skips_empty_stage(
    either_spark, small_data
):
    log = QuoteLog.read(either_spark, small_data)
    log_without_contracts = replace(
        log, contracts=log.contracts.where("contract_type = 'none'")
    )
    report = publish_processed(
        log_without_contracts, OutputFolder.at(either_spark, None)
    )
    assert (report["raw"]["rows"], report["processed"]["rows"]) == (log.raw.count(), 0)


def test_quotes_read_by_two_plan_branches_are_counted_once(
    spark, small_data, monkeypatch
):
    log = QuoteLog.read(spark, small_data)
    output = OutputFolder.at(spark, None)
    expected = publish_processed(log, output)
    monkeypatch.setattr("quotelens.operators.gap_fill.is_small", lambda _: False)
    assert publish_processed(log, output) == expected


def test_quality_report_ignores_observations_corrupted_by_task_retry(
    spark, monkeypatch
):
    real_get = Observation.get.fget
    monkeypatch.setattr(
        Observation, "get", property(lambda self: real_get(self) | {"n_rows": 99})
    )
    log = make_quote_log(spark, [{"quote_id": "A"}] * 3)
    raw, processed, n_dropped = publish_processed(
        log, OutputFolder.at(spark, None)
    ).values()
    assert (raw["rows"], processed["rows"], n_dropped) == (3, 1, 2)


def test_replay_time_range_filters_are_pushed_down(spark, small_data, plan_of):
    batch_df = split_by_range(
        read_table(spark, small_data, "supplier_quotes"), "received_at", 3
    )[1]
    assert re.search(r"PushedFilters: .*LessThan\(received_at", plan_of(batch_df))
